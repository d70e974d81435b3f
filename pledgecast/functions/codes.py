"""Cleanup for country and currency codes that were exported in each other's column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_CODE_LENGTH = 3


def repair_country(country: Column, currency: Column) -> Column:
    """Fill a null country from the currency column, which usually holds the misplaced value."""
    return F.coalesce(country, currency)


def validate_currency(currency: Column) -> Column:
    """Return the currency code if it has exactly three characters, otherwise null."""
    return F.when(F.length(currency) == CURRENCY_CODE_LENGTH, currency)
