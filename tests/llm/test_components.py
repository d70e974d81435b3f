"""Test connected components and tiled pairwise comparison within buckets."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pledgecast.llm import components
from pledgecast.llm.tiles import compare_in_tiles
from pledgecast.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.support.frames import settings


@pytest.mark.parametrize("n_lanes", ["1", "8"])
def test_connected_components_match_brute_force(spark, n_lanes):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 2000)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[300:700])]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(900)]
    with settings(spark, {"spark.sql.shuffle.partitions": n_lanes}):
        edges_df = create_small_dataframe(spark, "node bigint, other bigint", edges * 2)
        actual = components.connected_components(edges_df).collect()
    expected = brute_force.connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_parent_degree_is_bounded_for_star_graph(spark, monkeypatch):
    original_materialize = components.materialize
    max_degrees = []

    def materialize_and_record_degree(edges_df):
        materialized_df = original_materialize(edges_df)
        max_degrees.append(
            materialized_df.groupBy("parent").count().agg(F.max("count")).first()[0]
        )
        return materialized_df

    monkeypatch.setattr(components, "materialize", materialize_and_record_degree)
    star_df = spark.range(8000).select(
        F.col("id").alias("node"), F.lit(0).cast("long").alias("other")
    )
    assert (
        components.connected_components(star_df).filter("component_id = 0").count()
        == 7999
    )
    assert max(max_degrees) < 1200


def test_tiles_are_bounded_and_compare_each_pair_once_unless_already_grouped(spark):
    def emit_pairs(bucket, left, right):
        a = left["id"].to_pylist()
        b = right["id"].to_pylist()
        pairs = [
            sorted(pair)
            for pair in (combinations(a, 2) if left is right else product(a, b))
        ]
        sizes = pa.array([len({*a, *b})] * len(pairs), pa.int64())
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64())), "size": sizes})

    rows = [(i, 0, 7 if i >= 50 else None) for i in range(150)]
    rows += [(200, 1, None), (201, 1, None), *((i, 2, 7) for i in range(300, 340))]
    members = create_small_dataframe(spark, "id bigint, bucket bigint, kin int", rows)
    actual = compare_in_tiles(
        members, emit_pairs, "pair array<bigint>, size bigint", 20
    ).collect()
    expected = [
        (200, 201),
        *(pair for pair in combinations(range(150), 2) if pair[0] < 50),
    ]
    assert Counter(tuple(row.pair) for row in actual) == Counter(expected)
    assert max(row.size for row in actual) < 60
