"""Test skew handling when results too large to broadcast are joined back to the corpus.

Most rows in the test corpus are duplicates of a single clean row.
"""

import pytest
from pyspark.sql import functions as F

from pledgecast.llm.boilerplate import remove_boilerplate
from pledgecast.llm.decontamination import mark_contamination
from pledgecast.llm.secret_scan import find_secrets
from pledgecast.llm.spans import redact_documents
from pledgecast.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS, N_AFFECTED = 3200, 200


@pytest.fixture
def flooded(spark):
    affected_id = F.when(F.col("id") % (N_ROWS // N_AFFECTED) == 0, F.col("id"))
    # The password is synthetic test data.
    affected_text = F.concat(
        F.lit("alpha beta\npassword=hunter"), affected_id.cast("string")
    )
    return spark.range(N_ROWS, numPartitions=16).select(
        affected_id.alias("doc_id"),
        F.coalesce(affected_text, F.lit("nothing to see")).alias("text"),
        F.zeroifnull(affected_id).cast("string").alias("source"),
    )


def assert_not_skewed(df, is_affected):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(is_affected)
    )
    _, n_rows, n_affected = zip(*partition_counts.collect())
    assert (sum(n_rows), sum(n_affected)) == (N_ROWS, N_AFFECTED)
    assert max(n_rows) < N_ROWS / 2


def test_boilerplate_removal_avoids_partition_skew(flooded):
    assert_not_skewed(remove_boilerplate(flooded), F.col("n_removed") == 1)


def test_decontamination_avoids_partition_skew(spark, flooded):
    items = create_small_dataframe(
        spark, "item_id int, text string", enumerate(["alpha", "beta", "password"])
    )
    assert_not_skewed(mark_contamination(flooded, items), F.size("item_ids") == 3)


def test_redaction_avoids_partition_skew(flooded):
    assert_not_skewed(
        redact_documents(flooded, find_secrets), F.col("text") == "alpha beta\n[ASSIGN]"
    )
