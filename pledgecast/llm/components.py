"""Connected components for skewed graphs, where one component may contain most of the nodes.

Implements the alternating large-star/small-star algorithm (Kiveris et al., 2014) in its
partition-aware form (Park, Myaeng and Kang, 2016). Nodes are hashed into partitions ("lanes"). Each
node links to the minimum known node in its own partition, and only that node links to the overall
minimum. No node accumulates the edges of an entire component, and the edge count never grows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.workspace import materialize, get_shuffle_partitions


class UnionFind:
    """Task-local union-find, used to emit one edge per node instead of every connected pair."""

    def __init__(self, *ids: np.ndarray):
        self.ids = np.unique(np.concatenate(ids))
        self._roots = np.arange(len(self.ids))

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices of ``ids`` in ``self.ids``."""
        return np.searchsorted(self.ids, ids)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at indices ``left`` with those at indices ``right``, pairwise."""
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def smallest(self) -> np.ndarray:
        """Return the minimum connected ID for each of ``self.ids``."""
        return self.ids[self._roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with columns ``node`` and ``other``.

    Returns ``node`` and ``component_id`` (the minimum node in its component), omitting the minimum
    nodes themselves. Each iteration is materialized, so losing an executor costs at most one.
    """
    n_lanes = get_shuffle_partitions(edges.sparkSession)
    directed_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("child"),
        F.least("node", "other").alias("parent"),
    )
    while True:
        for step in (_split_high_degree_nodes, _run_large_star, _run_small_star):
            directed_edges = step(directed_edges, n_lanes)
        directed_edges = materialize(directed_edges)
        if directed_edges.filter("moved").isEmpty():
            return directed_edges.select(
                F.col("child").alias("node"), F.col("root").alias("component_id")
            )


def _lane(node: str, n_lanes: int) -> Column:
    return F.pmod(F.xxhash64(node), n_lanes)


def _split_high_degree_nodes(ties: DataFrame, n_lanes: int) -> DataFrame:
    """Limit a parent to one child in every other partition, so no task holds all of its edges."""
    child = F.col("child")
    parent = F.col("parent")
    lane = F.col("lane")
    min_child = F.min(child).over(Window.partitionBy(parent, lane))
    keeps_parent = (child == min_child) | (lane == _lane("parent", n_lanes))
    return (
        ties.select(child, parent, _lane("child", n_lanes).alias("lane"))
        .repartition(parent, lane)
        .distinct()
        .select(
            child, F.when(keeps_parent, parent).otherwise(min_child).alias("parent")
        )
    )


def _run_large_star(ties: DataFrame, n_lanes: int) -> DataFrame:
    """Link each node's children to the minimum nodes in its neighbourhood."""
    stars = _partition_by_centre(ties, [("parent", "child"), ("child", "parent")])
    return (
        _relink_stars(stars, n_lanes)
        .filter(F.col("child") > F.col("centre"))
        .withColumns(
            {"moved": F.col("parent") != F.col("centre"), "root": F.col("smallest")}
        )
    )


def _run_small_star(ties: DataFrame, n_lanes: int) -> DataFrame:
    """Link each node and all of its parents to the minimum node among them."""
    stars = (
        _partition_by_centre(
            ties, [("child", "parent"), ("child", "child")], "moved", "root"
        )
        .groupBy("centre", "member")
        .agg(F.bool_or("moved").alias("moved"), F.min("root").alias("root"))
    )
    had_multiple_parents = F.count("*").over(Window.partitionBy("centre")) > 2
    return (
        _relink_stars(stars, n_lanes)
        .withColumn("moved", F.col("moved") | had_multiple_parents)
        .filter(F.col("child") != F.col("smallest"))
        .select("child", "parent", "moved", "root")
    )


def _partition_by_centre(
    ties: DataFrame, endpoint_cols: list[tuple[str, str]], *extra_cols: str
) -> DataFrame:
    pairs = (
        F.struct(F.col(a).alias("centre"), F.col(b).alias("member"))
        for a, b in endpoint_cols
    )
    return ties.select(F.inline(F.array(*pairs)), *extra_cols).repartition("centre")


def _relink_stars(stars: DataFrame, n_lanes: int) -> DataFrame:
    """Link each member to its partition's minimum node, and that node to the star's minimum."""
    centre = F.col("centre")
    member = F.col("member")
    lane = _lane("member", n_lanes)
    star_min = F.least(centre, F.min(member).over(Window.partitionBy(centre)))
    partition_min = F.least(
        F.when(_lane("centre", n_lanes) == lane, centre),
        F.min(member).over(Window.partitionBy(centre, lane)),
    )
    parent = F.when(member == partition_min, star_min).otherwise(partition_min)
    return stars.withColumns({"child": member, "parent": parent, "smallest": star_min})
