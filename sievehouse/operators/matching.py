"""Group records that share a value, directly or transitively, without enumerating record pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.functions.sql import all_of, named
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import coalesce_for_write, written
from sievehouse.specs import KEY


def find_duplicate_values(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each duplicated value of ``on`` with its group size and minimum key, ignoring values with nulls."""
    return (
        df.filter(all_of(*(f"{column} IS NOT NULL" for column in on)))
        .groupBy(*on)
        .agg(*named(group_size="count(*)", group_id=f"min({KEY})"))
        .filter("group_size > 1")
    )


def find_match_groups(records: DataFrame, **match: str) -> DataFrame:
    """Return the records that equal another record on all ``match`` expressions. Nulls never match."""
    all_not_null = all_of(*(f"{name} IS NOT NULL" for name in match))
    values_df = written(records.select(KEY, *named(**match)).filter(all_not_null)).rows
    members_df = join_lookup(
        values_df, find_duplicate_values(values_df, list(match)), list(match), "inner"
    )
    return members_df.select(KEY, *match, "group_size", "group_id")


def cluster_records(records: DataFrame, match_exprs: Sequence[str]) -> DataFrame:
    """Cluster records that match transitively on any of ``match_exprs``, returning ``cluster_id`` and size.

    Each group of equal values is first reduced to its minimum key, its anchor. Only records that
    belong to several groups create edges between anchors, which keeps the graph small.
    """
    values_df = records.selectExpr(
        KEY, f"posexplode(array({', '.join(match_exprs)})) AS (link, value)"
    )
    groups_df = find_match_groups(values_df, link="link", value="value")
    members_df = written(
        groups_df.groupBy(KEY).agg(
            *named(anchor="min(group_id)", anchors="collect_set(group_id)")
        )
    ).rows
    edges_df = members_df.selectExpr(f"explode(anchors) AS {KEY}", "anchor AS lesser")
    roots_df = connected_components(edges_df.filter(f"{KEY} <> lesser").distinct())
    clustered_df = join_lookup(
        members_df, roots_df.withColumnRenamed(KEY, "anchor"), ["anchor"]
    )
    clustered_df = written(
        clustered_df.select(KEY, *named(cluster_id="coalesce(root, anchor)"))
    ).rows
    sizes_df = clustered_df.groupBy("cluster_id").agg(*named(cluster_size="count(*)"))
    return join_lookup(clustered_df, sizes_df, ["cluster_id"], "inner").select(
        KEY, "cluster_id", "cluster_size"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node with ``root``, the minimum node in its connected component.

    Edges must be distinct and point from ``record_id`` to a smaller node, ``lesser``. Alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) turn every component into a star. Long chains halve at each step, and the edge count never grows.
    """
    while True:
        materialized_edges = written(edges_df)
        edges_df = materialized_edges.rows
        adjacency_df = edges_df.selectExpr(
            f"stack(2, {KEY}, lesser, lesser, {KEY}) AS (node, neighbour)"
        )
        nodes = adjacency_df.groupBy("node").agg(
            *named(
                root="least(node, min(neighbour))",
                below="count_if(neighbour < node)",
                above="count_if(neighbour > node)",
            )
        )
        unconverged_count = "count_if(below > 1 OR (below > 0 AND above > 0))"
        nodes = written(
            coalesce_for_write(nodes, materialized_edges.count),
            unsettled=unconverged_count,
        )
        if not nodes.measures["unsettled"]:
            return nodes.rows.selectExpr(f"node AS {KEY}", "root")
        edges_df = coalesce_for_write(
            _small_stars(_large_stars(edges_df, nodes.rows)), materialized_edges.count
        )


def _large_stars(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Run the large-star step: replace each edge's smaller endpoint with the minimum of its neighbourhood."""
    joined_df = join_lookup(
        edges_df, nodes_df.selectExpr("node AS lesser", "root"), ["lesser"], "inner"
    )
    return joined_df.selectExpr(f"{KEY} AS greater", f"root AS {KEY}").distinct()


def _small_stars(edges_df: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("greater").agg(*named(lesser=f"min({KEY})"))
    neighbour_edges_df = join_lookup(
        edges_df, min_neighbour_df, ["greater"], "inner"
    ).filter(f"{KEY} <> lesser")
    node_edges_df = min_neighbour_df.withColumnRenamed("greater", KEY)
    return (
        neighbour_edges_df.select(KEY, "lesser").unionByName(node_edges_df).distinct()
    )
