"""Column expressions for lenient numeric parsing and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing numeric value.
MISSING_NUMBER = -1

_DECIMAL_PATTERN = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?\.[0-9]*+\s*+\z"


def lenient_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal and truncate it to an integer. Invalid input and overflow become null.

    Exports write whole amounts as ``1500.0``, which ``try_cast`` alone would reject. Casting via
    double instead would accept ``1e3`` and round ``0.99999999999999999999`` up to 1.
    """
    int_part = F.substring_index(text, ".", 1).try_cast(data_type)
    return F.when(text.rlike(_DECIMAL_PATTERN), int_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
