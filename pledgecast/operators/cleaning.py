"""Clean raw campaigns into the feature table. No step shuffles, so all support streaming."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions import times
from pledgecast.functions.codes import repair_country, validate_currency
from pledgecast.functions.numbers import MISSING_NUMBER, lenient_integer
from pledgecast.schemas import FAILED, FUNDED, LABEL

INTEGER_FIELDS = ("goal", "backers_count", "final_status")
TIME_FIELDS = ("deadline", "launched_at", "created_at")
TEXT_FIELDS = ("name", "description", "keywords")
DERIVED_TIMES = (
    "deadline2",
    "launched_at2",
    "days_campaign",
    "created_at2",
    "hours_prepa",
)
NUMERIC_FEATURES = ("days_campaign", "hours_prepa", "goal")

# The flag is nearly constant. The other two are known only after launch and would leak the label.
UNUSABLE_FIELDS = ("disable_communication", "backers_count", "state_changed_at")


def cast_integer_fields(campaigns: DataFrame) -> DataFrame:
    """Cast goal, backers and status to integers; non-numeric values become null."""
    typed_df = campaigns.withColumns(
        {name: lenient_integer(F.col(name)) for name in INTEGER_FIELDS}
    )
    return _add_pushdown_barrier(typed_df, ("goal", LABEL))


def drop_unusable_columns(campaigns: DataFrame) -> DataFrame:
    """Drop the columns that are unusable as features for a prediction at launch time."""
    return campaigns.drop(*UNUSABLE_FIELDS)


def repair_codes(campaigns: DataFrame) -> DataFrame:
    """Add the repaired codes ``country2`` and ``currency2``."""
    country = F.col("country")
    currency = F.col("currency")
    return campaigns.withColumns(
        {
            "country2": repair_country(country, currency),
            "currency2": validate_currency(currency),
        }
    )


def derive_durations(campaigns: DataFrame) -> DataFrame:
    """Replace the epoch columns with timestamp strings, ``days_campaign`` and ``hours_prepa``."""
    deadline, launched_at, created_at = map(F.col, TIME_FIELDS)
    epoch_seconds = {
        name: lenient_integer(F.col(name), "bigint") for name in TIME_FIELDS
    }
    return (
        _add_pushdown_barrier(campaigns.withColumns(epoch_seconds), TIME_FIELDS)
        .withColumns(
            {name: times.valid_epoch_or_null(F.col(name)) for name in TIME_FIELDS}
        )
        .withColumns(
            {
                "deadline2": times.epoch_to_string(deadline),
                "launched_at2": times.epoch_to_string(launched_at),
                "days_campaign": times.days_between(deadline, launched_at),
                "created_at2": times.epoch_to_string(created_at),
                "hours_prepa": times.elapsed_hours(launched_at, created_at),
            }
        )
        .drop(*TIME_FIELDS)
    )


def merge_text(campaigns: DataFrame) -> DataFrame:
    """Lowercase the three text columns and concatenate their non-null values into ``text``."""
    lowercased_df = campaigns.withColumns({name: F.lower(name) for name in TEXT_FIELDS})
    return lowercased_df.withColumn("text", F.concat_ws(" ", *TEXT_FIELDS))


def fill_missing_numbers(campaigns: DataFrame) -> DataFrame:
    """Set null or NaN goals and durations to -1."""
    return campaigns.fillna(MISSING_NUMBER, list(NUMERIC_FEATURES))


def parse_numeric_fields(raw: DataFrame) -> DataFrame:
    """Cast the numeric columns and derive the durations, as required by ``validation_rules``."""
    return derive_durations(cast_integer_fields(raw))


def prepare(raw: DataFrame) -> DataFrame:
    """Convert raw rows to the cleaned schema without filtering. Extra columns pass through."""
    return prepare_typed(parse_numeric_fields(raw))


def prepare_typed(typed_df: DataFrame) -> DataFrame:
    """Apply the remaining ``prepare`` steps to the output of ``parse_numeric_fields``."""
    pruned_df = drop_unusable_columns(typed_df)
    base_cols = [name for name in pruned_df.columns if name not in DERIVED_TIMES]
    output_cols = [*base_cols, "country2", "currency2", *DERIVED_TIMES, "text"]
    prepared_df = merge_text(repair_codes(pruned_df))
    return prepared_df.select(*map(_quote_identifier, dict.fromkeys(output_cols))).drop(
        "country", "currency"
    )


def validation_rules() -> dict[str, Column]:
    """Return the validation rules for prepared rows, in check order. Null counts as a failure."""
    return {
        "durations": (F.col("days_campaign") >= 0) & (F.col("hours_prepa") >= 0),
        "goal": F.col("goal") > 0,
        "status": F.col(LABEL).isin(FAILED, FUNDED),
    }


def passes_rules(*rule_names: str) -> Column:
    """Return a predicate for prepared rows that pass the named rules (all rules by default)."""
    conditions = validation_rules()
    return reduce(and_, (conditions[name] for name in rule_names or conditions))


def clean(raw: DataFrame) -> DataFrame:
    """Build the feature table from prepared rows that pass every rule. Duplicates are kept."""
    return prepare(raw).filter(passes_rules())


def prepare_unlabelled(raw: DataFrame) -> DataFrame:
    """Return the prepared rows that are neither failed nor funded but pass every other rule."""
    return prepare(raw).filter(
        passes_rules("durations", "goal") & ~passes_rules("status").eqNullSafe(True)
    )


def add_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to the unchanged raw rows; it is null if ``clean`` keeps the row."""
    parsed_cols = {*TIME_FIELDS, *INTEGER_FIELDS}
    with_raw_df = raw.withColumns(
        {f"_raw_{name}": F.col(name) for name in sorted(parsed_cols)}
    )
    violations = {
        name: ~rule.eqNullSafe(True) for name, rule in validation_rules().items()
    }
    reason = (
        F.when(
            F.col("days_campaign").isNull() | F.col("hours_prepa").isNull(), "bad_time"
        )
        .when(violations["durations"], "negative_duration")
        .when(violations["goal"], "bad_goal")
        .when(violations["status"], "bad_status")
    )
    raw_cols = (
        f"_raw_{name}" if name in parsed_cols else _quote_identifier(name)
        for name in raw.columns
    )
    return (
        parse_numeric_fields(with_raw_df)
        .select(*raw_cols, reason)
        .toDF(*raw.columns, "reason")
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean`` drops, each with its rejection ``reason``."""
    return add_rejection_reason(raw).filter(F.col("reason").isNotNull())


def _add_pushdown_barrier(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Block predicate pushdown on computed columns by passing them through a one-row generator.

    Otherwise the optimizer rewrites filters in terms of the raw strings and repeats the parsing
    for every column reference.
    """
    other_cols = [_quote_identifier(name) for name in df.columns if name not in columns]
    barrier_df = df.select(*other_cols, F.inline(F.array(F.struct(*columns))))
    return barrier_df.select(*map(_quote_identifier, df.columns))


def _quote_identifier(name: str) -> str:
    """Quote a column name, since pass-through names may contain special characters such as dots."""
    return "`" + name.replace("`", "``") + "`"
