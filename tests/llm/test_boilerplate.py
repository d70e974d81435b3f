"""Test boilerplate removal based on the number of distinct sites containing each line."""

import pytest
from pyspark.sql import functions as F

from pledgecast.llm import boilerplate
from pledgecast.sources.tables import create_small_dataframe
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id int, text string, source string"


@pytest.mark.usefixtures("as_if_large")
def test_exact_counts_correct_low_precision_hll_errors(spark):
    occurrences = spark.range(1, 500).select(
        F.col("id").alias("line"),
        F.explode(F.sequence(F.col("id") * 1000 + 1, F.col("id") * 1001)).alias("site"),
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", 7))
    estimated_df = occurrences.groupBy("line").agg(
        (estimate >= 200).alias("is_widespread")
    )
    assert not estimated_df.filter("is_widespread != (line >= 200)").isEmpty()
    common_df = boilerplate.filter_common_lines(
        occurrences, min_sites=200, sketch_bits=7
    )
    assert sorted(common_df.groupBy("line").count().collect()) == [
        (n, n) for n in range(200, 500)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("spare_copies", [False, True])
def test_removes_only_lines_reaching_min_sites(spark, spare_copies):
    cases = [
        ((1, "own\nshared\n\nshared", "a"), ("own\n", 2)),
        ((1, "own\n\tshared \r\npair", "a"), ("own\npair", 1)),
        ((None, "shared\npair\n", "b"), ("pair\n", 1)),
        ((3, "shared\n ", "c"), ("shared\n ", 0) if spare_copies else (" ", 1)),
        ((4, "pair\nshared\nShared", None), ("pair\nShared", 1)),
        ((5, None, "c"), (None, 0)),
    ]
    documents = create_small_dataframe(spark, SCHEMA, [row for row, _ in cases])
    cleaned_df = boilerplate.remove_boilerplate(
        documents, min_sites=3, spare_copies=spare_copies
    )
    assert_same_rows(
        cleaned_df.select("text", "n_removed").collect(),
        [expected for _, expected in cases],
    )


def test_cleans_documents_with_many_boilerplate_lines(spark):
    shared = "\n".join(map(str, range(150_000)))
    documents = create_small_dataframe(
        spark, SCHEMA, [(1, f"{shared}\n{site}", site) for site in "ab"]
    )
    cleaned_df = boilerplate.remove_boilerplate(documents, min_sites=2)
    assert sorted(cleaned_df.select("text", "n_removed").collect()) == [
        ("a", 150_000),
        ("b", 150_000),
    ]
