"""Test hierarchy resolution and duplicate clustering against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sievehouse.frames import create_local_df
from sievehouse.operators.hierarchy import resolve_hierarchy
from sievehouse.operators.matching import cluster_records
from tests.support import rows_of


def chain(prefix: str, length: int, last_parent: str | None) -> dict[str, str | None]:
    """Return a child-to-parent chain from ``<prefix>0`` to ``last_parent``, with the keys in between shuffled."""
    keys = [
        f"{prefix}0",
        *(
            f"{prefix}{n}"
            for n in random.Random(2).sample(range(1, length), length - 1)
        ),
    ]
    return dict(zip(keys, [*keys[1:], last_parent]))


def walk_ancestors(
    parents: dict[str, str | None], start: str
) -> tuple[list[str], tuple]:
    path = [start]
    while (parent := parents[path[-1]]) in parents and parent not in path:
        path.append(parent)
    if parent in path:
        return path, ("IN_CYCLE" if parent == start else "BELOW_CYCLE", None, None)
    return path, ("ROOTED" if parent is None else "ORPHANED", path[-1], len(path) - 1)


def make_random_hierarchy() -> dict[str, str | None]:
    rng = random.Random(4)
    return {
        f"n{n}": rng.choice([None, *(f"n{m}" for m in range(105))]) for n in range(100)
    }


HIERARCHIES = {
    "everything": chain("deep", 70, None)
    | chain("orphan", 8, "nobody")
    | chain("ring", 16, "ring0")
    | chain("odd", 7, "odd0")
    | chain("tail", 5, "odd3")
    | {"": None}
    | make_random_hierarchy(),
    "long tail on a loop": {f"a{n:02}": f"a{min(n + 1, 20):02}" for n in range(21)},
    "empty": {},
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_hierarchy_matches_brute_force(spark, parents):
    amounts = {key: n * n - 50 for n, key in enumerate(parents)}
    totals, resolutions = Counter(), {}
    for key in parents:
        path, resolutions[key] = walk_ancestors(parents, key)
        totals.update(dict.fromkeys(path, amounts[key]))
    rows = (
        {"record_id": key, "up": parents[key], "own": amounts[key]} for key in parents
    )
    df = create_local_df(spark, rows, "record_id string, up string, own int")
    assert rows_of(resolve_hierarchy(df, "up", total="own")) == [
        (key, *resolutions[key], totals[key]) for key in sorted(parents)
    ]


def test_cluster_records_matches_brute_force(spark):
    rng = random.Random(8)
    value_pairs = [(f"chain{n // 2}", f"chain{(n + 1) // 2}") for n in range(60)]
    value_pairs += (
        [("hot", None)] * 30 + [(None, None)] * 2 + [("same", None), (None, "same")]
    )
    value_pairs += [(str(rng.randrange(70)), str(rng.randrange(70))) for _ in range(80)]
    rng.shuffle(value_pairs)
    values_by_key = {
        f"k{n:03}": {(column_index, v) for column_index, v in enumerate(pair) if v}
        for n, pair in enumerate(value_pairs)
    }

    clusters: list[tuple[set, set]] = []
    for key, values in values_by_key.items():
        overlapping = [cluster for cluster in clusters if cluster[1] & values]
        clusters = [cluster for cluster in clusters if cluster not in overlapping]
        clusters.append(
            (
                {key}.union(*(c[0] for c in overlapping)),
                values.union(*(c[1] for c in overlapping)),
            )
        )

    rows = (
        {"record_id": key, "a": a, "b": b}
        for key, (a, b) in zip(values_by_key, value_pairs)
    )
    df = create_local_df(spark, rows, "record_id string, a string, b string")
    assert rows_of(cluster_records(df, ["a", "b"])) == sorted(
        (key, min(keys), len(keys))
        for keys, _ in clusters
        if len(keys) > 1
        for key in keys
    )
