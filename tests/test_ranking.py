"""Tests for ranking, top-k and running totals across partitions, against a Python reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import ranking
from pledgecast.sources.tables import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.frames import settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    groups = rng.choices(["hot", "a", "b", None], [20, 2, 0.05, 1], k=2000)
    return [(group, value, rng.randrange(5)) for value, group in enumerate(groups)]


@pytest.fixture
def frame(spark, rows):
    return create_small_dataframe(
        spark, "group string, value int, amount int", rows
    ).repartition(5)


def test_rank_all_assigns_consecutive_ranks_in_sort_order(frame, rows):
    ranked_df = ranking.rank_all(frame, [F.desc("amount"), "value"], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert ranked_df.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]


def test_rank_all_handles_empty_input(frame):
    assert (
        ranking.rank_all(frame.filter("value < 0"), ["value"], "rank").collect() == []
    )


def test_top_k(frame):
    top_df = ranking.top_k(frame, 2, [F.desc("value")], "rank")
    assert top_df.select("value", "rank").collect() == [(1999, 1), (1998, 2)]


@pytest.mark.parametrize("built_in_limit", ["1000", "2"])
def test_top_k_per_group(spark, frame, rows, built_in_limit):
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": built_in_limit}
    ):
        actual = ranking.top_k_per_group(frame, "group", 7, ["value"], "rank").collect()
    group_counts, expected = Counter(), []
    for row in rows:
        group_counts[row[0]] += 1
        expected += [(*row, group_counts[row[0]])] * (group_counts[row[0]] <= 7)
    assert_same_rows(actual, expected)


def test_running_totals_accumulate_across_partitions(frame, rows):
    running_totals, expected = Counter(), []
    for row in rows:
        running_totals[row[0]] += row[2]
        expected.append((*row, running_totals[row[0]]))
    totals_df = ranking.add_running_totals(frame, "group", "value", ["amount"])
    assert_same_rows(
        totals_df.select(*frame.columns, "amount_so_far", "amount_total").collect(),
        [(*row, running_totals[row[0]]) for row in expected],
    )
