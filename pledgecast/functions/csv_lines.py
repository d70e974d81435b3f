"""Column expressions to classify, validate and parse individual lines of a CSV export."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgecast.schemas import CAMPAIGN_FIELDS

# Exports use this lowercase literal for a missing value in any column.
NULL_MARKER = "false"
HEADER_PREFIX = f"{CAMPAIGN_FIELDS[0]},"

# Spark's parser fails the whole job on a line with more fields than this (20,480 by default).
MAX_FIELDS = 1 << 20

# from_csv stops at U+FFFF, so it is replaced with a placeholder that cannot occur within a line.
_RECORD_END, _STAND_IN = "\uffff", "\r"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect that defines how quotes are escaped inside a quoted field.

    The patterns use possessive quantifiers to match fields of any length without backtracking.
    """

    escape: str
    quoted_field: str

    @property
    def field(self) -> str:
        """Regex matching a single quoted or unquoted field."""
        return f'(?:{self.quoted_field}|(?!")[^,]*+)'

    @property
    def reader_options(self) -> dict[str, str]:
        """Spark CSV reader options for this dialect."""
        return {
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
            "nullValue": NULL_MARKER,
            "maxColumns": str(MAX_FIELDS),
        }


BACKSLASH = Dialect(escape="\\", quoted_field=r'"(?:[^"\\]++|\\[\s\S])*+"')
DOUBLED_QUOTES = Dialect(escape='"', quoted_field=r'"(?:[^"]++|"")*+"')


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_header(line: Column) -> Column:
    """Return whether the line is a header. Concatenated exports repeat the header mid-file."""
    return line.startswith(HEADER_PREFIX)


def parse_header_names(header: Column) -> Column:
    """Parse a header into lowercase column names, mapping ``desc`` to ``description``."""

    def normalize_name(field: Column) -> Column:
        name = F.lower(F.btrim(field, F.lit('" ')))
        return F.when(name == "desc", "description").otherwise(name)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), header), F.lit(f",({BACKSLASH.field})"), 1
    )
    return F.transform(fields, normalize_name)


def extract_valid_records(line: Column, dialect: Dialect, n_fields: int) -> Column:
    """Return the line truncated to ``n_fields`` fields, as a single-element array.

    The array is empty if the quoting is malformed: a quoted field is unterminated, or has extra
    characters between its closing quote and the delimiter.
    """
    field, n_remaining = dialect.field, n_fields - 1
    pattern = rf"\A({field}(?:,{field}){{0,{n_remaining}}}+)(?:,{field})*+\z"
    return F.regexp_extract_all(line, F.lit(pattern), 1)


def enforce_field_limit(line: Column, dialect: Dialect, n_fields: int) -> Column:
    """Drop extra fields from a line that could exceed the Spark CSV parser's column limit."""
    prefix = F.substring_index(line, ",", MAX_FIELDS - 1)
    truncated = F.coalesce(
        F.get(extract_valid_records(line, dialect, n_fields), 0), prefix
    )
    return F.when(F.octet_length(line) < MAX_FIELDS - 1, line).otherwise(truncated)


def count_fields(line: Column, dialect: Dialect) -> Column:
    """Count the line's fields, including empty ones. Return null if its quoting is malformed."""
    delimited = F.concat(F.lit(","), line)
    field = f",{dialect.field}"
    return F.when(
        delimited.rlike(rf"\A(?:{field})++\z"), F.regexp_count(delimited, F.lit(field))
    )


def split_fields(line: Column, dialect: Dialect, field_names: Sequence[str]) -> Column:
    """Parse the line into a struct, assigning ``field_names`` by position.

    Missing fields are null. Callers must apply ``restore_field`` to each parsed field.
    """
    sanitized = F.replace(line, F.lit(_RECORD_END), F.lit(_STAND_IN))
    schema = ", ".join(f"{name} string" for name in field_names)
    return F.from_csv(sanitized, F.lit(schema), dialect.reader_options)


def restore_field(field: Column) -> Column:
    """Restore the U+FFFF characters that ``split_fields`` replaced before parsing."""
    return F.replace(field, F.lit(_STAND_IN), F.lit(_RECORD_END))


def scrub_quote_runs(line: Column) -> Column:
    """Replace each run of two or more double quotes, left by repeated re-exports, with a space."""
    return F.when(line.contains('""'), F.regexp_replace(line, '""+', " ")).otherwise(
        line
    )
