"""Split campaigns into training, validation and test sets."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.schemas import FAILED, FUNDED, LABEL

FIT = "fit"
VALIDATION = "validation"
TEST = "test"

# Hold out 10% of the rows as the test set and split the rest 70/30 for tuning.
TUNING_FRACTIONS = {FIT: 0.7, VALIDATION: 0.3}
TRAINING_FRACTIONS = {FIT: 0.63, VALIDATION: 0.27, TEST: 0.1}

DEFAULT_SEED = 0

_DOUBLE_BITS = 53


def assign_split(
    df: DataFrame,
    key: Column | str,
    weights: Mapping[str, float] = TRAINING_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column, assigning rows pseudo-randomly in proportion to ``weights``.

    Assignment is based on a hash of the row's ``key``. Unlike ``randomSplit``, it needs no sort,
    and neither repartitioning nor a task retry can leak a test row into the training set.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every split needs a share above 0")
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _DOUBLE_BITS)
    sample = hash_bits / (1 << _DOUBLE_BITS) * sum(weights.values())
    *names, last_split = weights
    cases = (
        F.when(sample < end, name)
        for name, end in zip(names, accumulate(weights.values()))
    )
    return df.withColumn("split", F.coalesce(*cases, F.lit(last_split)))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that ``assign_split`` assigned to any of ``splits``."""
    return df.filter(F.col("split").isin(*splits))


def hold_out_latest_year(campaigns: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Split campaigns by launch date into earlier years and the latest calendar year.

    Return None if either class is missing from the earlier years, since training needs both.
    """
    year = F.substring_index("launched_at2", "-", 1)
    min_year_exprs = (
        F.min(F.when(F.col(LABEL) == label, year)) for label in (FAILED, FUNDED)
    )
    latest_year, *min_years = campaigns.agg(F.max(year), *min_year_exprs).first()
    if any(min_year in (None, latest_year) for min_year in min_years):
        return None
    # Filter on the column directly so that predicate pushdown can skip row groups.
    launched_at = F.col("launched_at2")
    return campaigns.filter(launched_at < latest_year), campaigns.filter(
        launched_at >= latest_year
    )
