"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sievehouse.frames import create_local_df
from tests.support import data_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = {
    "aa": "ka to mi su ra ne ho yu shi wa".split(),
    "bb": "sch ung ver ein lich keit auf der tz ö".split(),
    "cc": "eau tion ment que ré ois elle ç les ier".split(),
}

# Names that the operators also use for their output or intermediate columns.
_CONFLICTING_COLUMNS = "size count row rank key score position fingerprint _text _cell _tie _rank _measured _identity".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic pseudo-random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 1, 1])[0] for word in words
    )


def make_documents(
    texts: Iterable[str | None], first: int = 0, **overrides
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "aa", "source": "web"} | overrides
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_rows(long_words: int = 60_000) -> list[dict]:
    """Build rows with nulls in every column, blank, tiny and very long texts, a duplicate row and a duplicate ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "Two Words",
        "É\xa0😀 \x00\x1f é\u2028e",
        generate_text(1, long_words),
        "y" * 200_000,
    ]
    rows = make_documents(texts, first=9000)
    rows += make_documents([generate_text(2, 40)], first=9100) * 2
    rows += make_documents([generate_text(3, 40)], first=9100)
    rows += make_documents([generate_text(4, 40)], first=9101, lang=None, source=None)
    return [
        *rows,
        *make_documents([generate_text(5, 40)], doc_id=None),
        dict.fromkeys(rows[0]),
    ]


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("mine") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )


def make_labels_df(
    spark: SparkSession, label_col: str, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    rows = ({"doc_id": doc_id, label_col: label} for doc_id, label in labels)
    return create_local_df(spark, rows, f"doc_id bigint, {label_col} int")


def write_tables(
    spark: SparkSession,
    output_dir: Path,
    documents: list[dict],
    labels: list[dict],
    benchmark_items: list[dict],
) -> str:
    tables = {
        "documents": frame(spark, documents),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
