"""Near-duplicate detection with SimHash fingerprints, using Golay-code keys to generate candidates.

The search reads the text once and never shuffles it. Fingerprints are deduplicated before keys are
generated, so any number of exact duplicates costs the same as a single document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    isnull,
    struct,
    xxhash64,
)

from sievehouse.llm.batches import annotate
from sievehouse.llm.columns import unique_column_names
from sievehouse.llm.golay import KEYS_PER_FINGERPRINT, MAX_DISTANCE, compute_fuzzy_keys
from sievehouse.llm.words import to_bytes_array, compute_shingle_hashes
from sievehouse.operators.joins import join_lookup
from sievehouse.operators.matching import connected_components
from sievehouse.scratch import (
    CountedFrame,
    broadcast_if_small,
    coalesce_for_write,
    written,
)
from sievehouse.specs import KEY

# Buckets larger than this skip pairwise comparison; their fingerprints are matched by midpoint instead.
CROWDED_ABOVE = 16
LINKS_PER_TASK = 1_000_000

_HASHES_PER_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in more than half of its shingle hashes."""
    hashes = compute_shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 2); no such
    pair is missed. ``component_id`` is the smallest id in the connected component, and is null only if
    all its ids are null. Texts with no words have fingerprint zero and are matched like any other.
    """
    members = _assign_components(docs, shingle_words, max_distance).rows
    return members.select(
        "identity.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, exactly once even if it is duplicated."""
    (identity_col,) = unique_column_names(docs, "identity")
    members = _assign_components(docs, shingle_words, max_distance)
    identity_counts = members.rows.groupBy(
        col("identity").alias(identity_col), expr("identity = keeper AS stays")
    ).count()
    duplicates = coalesce_for_write(
        identity_counts.filter("NOT stays OR count > 1"), members.count
    )
    duplicates = written(duplicates, repeated="count_if(stays)")
    keyed_docs = docs.withColumn(identity_col, _document_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.rows.select(identity_col), duplicates.count),
        identity_col,
        "left_anti",
    )
    if num_repeated := duplicates.measures["repeated"]:
        canonical_keys = broadcast_if_small(
            duplicates.rows.filter("stays").select(identity_col), num_repeated
        )
        deduplicated = deduplicated.union(
            keyed_docs.join(canonical_keys, identity_col, "left_semi").dropDuplicates(
                [identity_col]
            )
        )
    return deduplicated.drop(identity_col)


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``greater`` > ``lesser``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. The work per fingerprint is bounded by a
    constant, regardless of how many others are similar to it.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find fingerprints that are 0 to {MAX_DISTANCE} bits apart"
        )

    @arrow_udf("array<bigint>")
    def fuzzy_keys_udf(values: pa.Array) -> pa.Array:
        return compute_fuzzy_keys(values.to_numpy())

    keys = fingerprints.select(
        "fingerprint", explode_outer(fuzzy_keys_udf("fingerprint")).alias("key")
    )
    num_keys = KEYS_PER_FINGERPRINT * fingerprints.count()
    buckets = keys.groupBy("key").count().filter("count > 1")
    buckets = _stored(
        buckets.select("key", (col("count") > CROWDED_ABOVE).alias("crowded")), num_keys
    ).rows
    candidates = _stored(join_lookup(keys, buckets, ["key"], "inner"), num_keys).rows

    within_distance = expr(
        f"greater > lesser AND bit_count(greater ^ lesser) <= {max_distance}"
    )
    sparse_candidates = candidates.filter("NOT crowded")
    pairs = sparse_candidates.selectExpr("key", "fingerprint AS greater").join(
        sparse_candidates.selectExpr("key", "fingerprint AS lesser"), "key"
    )
    dense_candidates = candidates.filter("crowded").select("fingerprint").distinct()
    return (
        pairs.drop("key")
        .union(_find_edges_by_midpoint(dense_candidates))
        .filter(within_distance)
        .distinct()
    )


def _find_edges_by_midpoint(fingerprints: DataFrame) -> DataFrame:
    """Find edges for oversized buckets exactly, by grouping fingerprints on shared midpoints.

    Two fingerprints at most two bits apart are both within one bit of some midpoint. At most 65
    fingerprints share a midpoint, and they are all within two bits of each other, so connecting
    each one to a single hub is enough.
    """
    flip_masks = (
        "transform(sequence(0, 64), bit -> IF(bit = 64, 0L, shiftleft(1L, bit)))"
    )
    return (
        fingerprints.selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
        .groupBy(expr("fingerprint ^ flip AS midpoint"))
        .agg(collect_list("fingerprint").alias("around"))
        .filter("size(around) > 1")
        .selectExpr(
            "IF(array_contains(around, midpoint), midpoint, array_min(around)) AS hub",
            "explode(around) AS spoke",
        )
        .selectExpr("greatest(hub, spoke) AS greater", "least(hub, spoke) AS lesser")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> CountedFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``keeper`` (the smallest identity in its component)."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in to_bytes_array(texts)
            ]
        }

    hashed = annotate(
        docs.select(_document_key().alias("identity"), "text"),
        "fingerprint bigint",
        compute_fingerprints,
    )
    hashed = written(hashed.drop("text"))
    vertices = _stored(
        hashed.rows.groupBy("fingerprint").agg(F.min("identity").alias("keeper")),
        hashed.count,
    ).rows
    edges = _stored(
        find_fingerprint_edges(vertices.select("fingerprint"), max_distance),
        hashed.count,
    )
    components = _stored(
        vertices.join(_find_component_roots(edges), "fingerprint"), edges.count
    ).rows
    min_identities = components.groupBy("root").agg(F.min("keeper").alias("least"))
    canonical_keys = vertices.join(
        join_lookup(components.drop("keeper"), min_identities, ["root"], "inner"),
        "fingerprint",
        "left",
    )
    canonical_keys = canonical_keys.select(
        "fingerprint", coalesce("least", "keeper").alias("keeper")
    )
    return CountedFrame(
        coalesce_for_write(
            join_lookup(hashed.rows, canonical_keys, ["fingerprint"], "inner"),
            hashed.count,
        ),
        hashed.count,
    )


def _stored(rows: DataFrame, about: int) -> CountedFrame:
    return written(coalesce_for_write(rows, about))


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("nameless"), "doc_id", xxhash64("text").alias("digest")
    )


def _find_component_roots(edges: CountedFrame) -> DataFrame:
    """Map each ``fingerprint`` that has an edge to the ``root`` of its connected component.

    Each task first contracts its bounded partition of edges into star graphs, which saves most iterations.
    """
    partitioned_edges = edges.rows.repartitionByRange(
        max(1, math.ceil(edges.count / LINKS_PER_TASK)), "greater"
    )
    star_edges = partitioned_edges.mapInArrow(
        _contract_to_stars, "greater bigint, lesser bigint"
    ).distinct()
    star_edges = coalesce_for_write(star_edges.toDF(KEY, "lesser"), edges.count)
    return connected_components(star_edges).withColumnRenamed(KEY, "fingerprint")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    yield pa.record_batch(
        {"greater": nodes[is_non_root], "lesser": nodes[parent][is_non_root]}
    )
