"""Campaign success rates by feature, and detection of unseen values in new campaigns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.text import tokenize
from pledgecast.operators.vocabulary import distinct_terms
from pledgecast.schemas import FUNDED, LABEL


def launch_month() -> Column:
    """Return the launch month of a cleaned campaign as ``yyyy-MM``."""
    return F.substring_index("launched_at2", "-", 2).alias("launch_month")


def count_outcomes() -> list[Column]:
    """Return the aggregate expressions ``n_rows`` and ``n_funded``."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL) == FUNDED).alias("n_funded"),
    ]


def success_rates_by(campaigns: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the class balance and mean durations for each group of cleaned campaigns."""
    return campaigns.groupBy(*keys).agg(
        *count_outcomes(),
        F.avg(LABEL).alias("success_rate"),
        F.avg("days_campaign").alias("mean_days"),
        F.avg("hours_prepa").alias("mean_hours"),
    )


def term_success_rates(campaigns: DataFrame, min_df: int) -> DataFrame:
    """Compute the success rate of campaigns using each term, and its ``lift`` over the baseline."""
    baseline_rate = campaigns.agg(F.avg(LABEL)).scalar()
    return (
        distinct_terms(campaigns, LABEL)
        .groupBy("term")
        .agg(*count_outcomes())
        .filter(F.col("n_rows") >= min_df)
        .withColumn("success_rate", F.col("n_funded") / F.col("n_rows"))
        .withColumn("lift", F.try_divide("success_rate", baseline_rate))
    )


def unseen_values(
    campaigns: DataFrame, reference: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return terms and ``columns`` values absent from ``reference``, with their ``n_campaigns``.

    Uses a union and one aggregation instead of a join, so frequent words are partially aggregated
    within each task and do not skew a shuffle partition.
    """
    input_cols = ["text", *columns]
    combined = campaigns.select(*input_cols, F.lit(False).alias("known")).union(
        reference.select(*input_cols, F.lit(True))
    )
    values = F.concat(F.array(*columns), F.array_distinct(tokenize(F.col("text"))))
    return (
        combined.select("known", F.posexplode(values).alias("position", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy(F.least("position", F.lit(len(columns))).alias("kind"), "value")
        .agg(F.count("*").alias("n_campaigns"), F.bool_or("known").alias("known"))
        .filter(~F.col("known"))
        .select(
            F.lit([*columns, "term"])[F.col("kind")].alias("kind"),
            "value",
            "n_campaigns",
        )
    )
