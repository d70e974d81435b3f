"""Data quality reports for campaigns before cleaning.

A ``typed`` argument is the output of ``cleaning.parse_numeric_fields`` on raw campaigns.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.operators import cleaning, profiling
from pledgecast.operators.ranking import top_k
from pledgecast.schemas import CAMPAIGN_FIELDS, LABEL
from pledgecast.sources.exports import PARSERS

# Row limits for the country and currency code reports, and for all other frequency reports.
TOP_CODES = 50
TOP_VALUES = 20

# Maps each frequency report to its grouping columns.
FREQUENCY_TABLES = {
    "communication_flags": ["disable_communication"],
    "currencies_without_country": ["currency"],
    "country_currency_pairs": ["country2", "currency2"],
    "preparation_hours": ["hours_prepa"],
    "class_balance": [LABEL],
}


def number_summary(typed: DataFrame) -> DataFrame:
    """Compute summary statistics for goal, backers and status."""
    return profiling.describe_numeric(typed, cleaning.INTEGER_FIELDS)


def currencies_without_country(raw: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return the most frequent currency values among rows with a null country."""
    return profiling.top_values(raw.filter(F.col("country").isNull()), "currency", k=k)


def code_pairs(raw: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return the most frequent pairs of repaired country and currency codes."""
    return profiling.top_values(
        cleaning.repair_codes(raw), "country2", "currency2", k=k
    )


def preparation_hours(typed: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent preparation times among campaigns with valid durations."""
    return profiling.top_values(
        typed.filter(cleaning.passes_rules("durations")), "hours_prepa", k=k
    )


def class_balance(typed: DataFrame) -> DataFrame:
    """Return the count and share of each status among campaigns with valid durations and goals."""
    return profiling.value_shares(
        typed.filter(cleaning.passes_rules("durations", "goal")), LABEL
    )


def frequency_counts(typed: DataFrame) -> DataFrame:
    """Compute all ``FREQUENCY_TABLES`` in one pass, returning ``title``, keys and ``count``.

    In each row, grouping columns that belong to other reports are null.
    """
    report_filters = {
        "communication_flags": F.lit(True),
        "currencies_without_country": F.col("country").isNull(),
        "country_currency_pairs": F.lit(True),
        "preparation_hours": cleaning.passes_rules("durations"),
        "class_balance": cleaning.passes_rules("durations", "goal"),
    }
    grouping_sets = list(FREQUENCY_TABLES.values())
    in_report = {
        title: F.grouping(keys[0]) == 0 for title, keys in FREQUENCY_TABLES.items()
    }
    return (
        cleaning.repair_codes(typed)
        .withColumns(report_filters)
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(
            F.coalesce(*(F.when(in_report[t], t) for t in in_report)).alias("title"),
            F.coalesce(*(F.when(in_report[t], F.count_if(t)) for t in in_report)).alias(
                "count"
            ),
        )
        .filter(F.col("count") > 0)
    )


def funnel(typed: DataFrame) -> DataFrame:
    """Count the input, kept and dropped rows for each successive validation rule, in one pass."""
    rule_names = list(cleaning.validation_rules())
    pass_counts = (
        F.count_if(cleaning.passes_rules(*rule_names[: i + 1]))
        for i in range(len(rule_names))
    )
    stage_index = F.col("pos")
    row_counts = F.col("left")
    return (
        typed.agg(F.array(F.count("*"), *pass_counts).alias("left"))
        .select("left", F.posexplode(F.lit(rule_names)))
        .select(
            (stage_index + 1).alias("stage_no"),
            F.col("col").alias("stage"),
            row_counts[stage_index].alias("n_in"),
            row_counts[stage_index + 1].alias("n_kept"),
            (row_counts[stage_index] - row_counts[stage_index + 1]).alias("n_dropped"),
        )
    )


def count_parser_results(lines_df: DataFrame) -> DataFrame:
    """Count the export lines that each ``parser`` parses, and how many of them pass validation."""
    parser_counts = (
        cleaning.parse_numeric_fields(parse(lines_df)).agg(
            F.lit(name).alias("parser"),
            F.count("*").alias("n_parsed"),
            F.count_if(cleaning.passes_rules()).alias("n_cleaned"),
        )
        for name, parse in PARSERS.items()
    )
    return reduce(DataFrame.union, parser_counts)


def count_cast_failures(raw: DataFrame) -> DataFrame:
    """Cast goal, backers and status to integers, and add each row's failure count as ``n_lost``."""
    n_non_null = sum(
        F.col(name).isNotNull().cast("int") for name in cleaning.INTEGER_FIELDS
    )
    typed_df = cleaning.cast_integer_fields(raw.withColumn("_n_filled", n_non_null))
    return typed_df.withColumn("n_lost", F.col("_n_filled") - n_non_null).drop(
        "_n_filled"
    )


def flag_repairs(raw: DataFrame) -> DataFrame:
    """Repair both codes and flag the changes in ``country_filled`` and ``currency_voided``."""
    return cleaning.repair_codes(raw).withColumns(
        {
            "country_filled": F.col("country").isNull() & F.col("country2").isNotNull(),
            "currency_voided": F.col("currency").isNotNull()
            & F.col("currency2").isNull(),
        }
    )


def preview(raw: DataFrame, key: str) -> DataFrame:
    """Return the first records by ``key`` at the raw, repaired and cleaned stages, in long format."""
    repaired_df = cleaning.merge_text(
        cleaning.repair_codes(cleaning.cast_integer_fields(raw))
    )
    repaired_cols = (
        *cleaning.TIME_FIELDS,
        *cleaning.TEXT_FIELDS,
        "goal",
        LABEL,
        "country2",
        "currency2",
    )
    cleaned_df = cleaning.clean(raw)
    stages = (
        _preview_stage(raw, "raw", key, 20, CAMPAIGN_FIELDS),
        _preview_stage(
            repaired_df, "repaired", key, 50, ("project_id", *repaired_cols)
        ),
        _preview_stage(
            cleaned_df, "cleaned", key, 5, ("project_id", "days_campaign", "text")
        ),
    )
    return reduce(DataFrame.union, stages)


def _preview_stage(
    df: DataFrame, stage: str, key: str, k: int, columns: Sequence[str]
) -> DataFrame:
    """Unpivot one record for each of the ``k`` lowest keys.

    The keys are collected first so that text is read and shuffled only for the selected records.
    """
    first_keys = [row[key] for row in df.select(key).distinct().orderBy(key).take(k)]
    selected_df = df.filter(F.col(key).isin(first_keys)).dropDuplicates([key])
    string_cols = (F.col(name).cast("string") for name in columns)
    return (
        top_k(selected_df, k, [key], "row_no")
        .select(F.lit(stage).alias("stage"), key, "row_no", *string_cols)
        .unpivot(["stage", key, "row_no"], list(columns), "column_name", "value")
    )
