"""Column expressions for tokenizing text and processing per-document token arrays."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, digits and underscores.
TOKEN_PATTERN = r"\w+"


def split_words(line: Column) -> Column:
    """Split the line on single spaces, keeping all empty strings except trailing ones.

    An empty line yields one empty string; a line of only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    return F.when((line == "") | (trimmed != ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def tokenize(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Return all matches of ``pattern`` in the lowercased text, or an empty array for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def mentions_any(text: Column, terms: Sequence[str]) -> Column:
    """Return whether the text contains any of ``terms`` as a token.

    Intended for short term lists. Scanning stops at the first match.
    """
    if not terms:
        return F.lit(False)
    alternation = "|".join(map(re.escape, terms))
    return F.lower(text).rlike(rf"(?<!\w)(?:{alternation})(?!\w)").eqNullSafe(True)


def run_ends(ordered: Column) -> Column:
    """Return the exclusive end index of each run of equal elements in a sorted array."""
    offsets = F.sequence(F.lit(1), F.size(ordered))
    return F.filter(
        offsets, lambda end: ~F.get(ordered, end - 1).eqNullSafe(F.get(ordered, end))
    )


def drop_positions(tokens: Column, positions: Column) -> Column:
    """Remove the tokens at the zero-based ``positions``. ``tokens`` must not be empty."""
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens) - 1), positions
    )
    return F.transform(remaining_positions, lambda position: tokens[position])
