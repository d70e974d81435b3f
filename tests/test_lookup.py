"""Tests for skewed lookup joins and category encoding, above and below the broadcast threshold."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pledgecast.operators.categories import encode_categories, fit_codes
from pledgecast.operators.lookup import BROADCAST_SETTING, LookupTable
from pledgecast.sources.tables import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.frames import get_query_plan, settings


@pytest.fixture
def skewed(spark):
    """Return skewed data (1/2 hot key, 1/6 null keys) and a lookup table missing the last keys."""
    id_col = F.col("id")
    key = F.when(id_col % 2 == 0, "hot").when(id_col % 3 > 0, id_col.cast("string"))
    df = spark.range(3000, numPartitions=4).withColumn("key", key)
    counts_df = df.filter("id < 2900 AND key IS NOT NULL").groupBy("key").count()
    return df, LookupTable.build(counts_df, "key", "count")


@pytest.mark.parametrize("budget", ["0", "2000", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_matches_standard_join(spark, skewed, budget, how):
    df, lookup = skewed
    with settings(spark, {BROADCAST_SETTING: budget}):
        joined_df = lookup.attach(df, ["count"], keep_unknown=how == "left")
    expected_df = df.join(lookup.table, "key", how).select("id", "key", "count")
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_lookup_below_broadcast_threshold_avoids_shuffle(skewed):
    df, lookup = skewed
    assert "hashpartitioning" not in get_query_plan(lookup.attach(df, ["count"]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("frequent", ["hot", "unknown", None])
def test_hot_key_does_not_skew_join_partitions(skewed, frequent):
    df, lookup = skewed
    df = df.withColumn(
        "key", F.when(F.col("key") == "hot", frequent).otherwise(F.col("key"))
    )
    joined_df = lookup.attach(df, ["count"], keep_unknown=True)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    sizes = Counter(
        pid for pid, _ in joined_df.select(F.spark_partition_id(), "count").collect()
    )
    assert len(sizes) == 8
    assert max(sizes.values()) < 1.6 * 3000 / 8


@pytest.mark.usefixtures("as_if_large")
def test_chained_lookups_compute_input_once(skewed):
    df, lookup = skewed
    joined = lookup.attach(
        lookup.attach(df, [], keep_unknown=True), ["count"], keep_unknown=True
    )
    assert get_query_plan(joined).count(") Range") == 1


def test_categories_are_indexed_by_frequency_with_unknown_values_last(spark):
    train_df = create_small_dataframe(
        spark, "value string", zip(["z", "z", "b", "a", None, None, None])
    )
    input_df = create_small_dataframe(
        spark, "value string", zip(["z", "a", "b", None, "new"])
    )
    encoded_df = encode_categories(input_df, fit_codes(train_df, "value"), "index")
    assert dict(encoded_df.collect()) == {"z": 0, "a": 1, "b": 2, None: 3, "new": 3}


def test_strict_encoding_raises_on_unknown_values(spark):
    train_df = create_small_dataframe(spark, "value string", [("a",)])
    codes = fit_codes(train_df, "value")
    assert encode_categories(train_df, codes, "index", strict=True).collect() == [
        ("a", 0)
    ]
    with pytest.raises(SparkRuntimeException, match="unknown value: b"):
        encode_categories(
            create_small_dataframe(spark, "value string", [("b",)]),
            codes,
            "index",
            True,
        ).collect()
