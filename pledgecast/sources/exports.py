"""Parsers for campaign exports: CSV files with a header and usually 14 ordered string fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions import csv_lines
from pledgecast.functions.csv_lines import BACKSLASH, DOUBLED_QUOTES, Dialect
from pledgecast.schemas import CAMPAIGN_FIELDS
from pledgecast.sources import files
from pledgecast.sources.headers import Layouts, detect_headers

RECORD = "record"
BLANK = "blank"
HEADER = "header"
ILL_QUOTED = "ill_quoted"


@dataclass(frozen=True)
class Parser:
    """CSV line parser with configurable handling of malformed quoting, which can shift fields.

    Malformed lines produce no record unless ``scrub`` repairs them by blanking out consecutive
    quotes or ``salvage`` keeps the best-effort output of Spark's parser.
    """

    dialect: Dialect = BACKSLASH
    scrub: bool = False
    salvage: bool = False

    def __call__(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with the campaign fields parsed by position, preserving other columns.

        Blank lines and headers are dropped. Missing fields are padded with nulls and extra fields
        are discarded.
        """
        line = F.col("line")
        n_fields = len(CAMPAIGN_FIELDS)
        data_lines = lines.filter(
            ~csv_lines.is_blank(line) & ~csv_lines.is_header(line)
        )
        records = data_lines.withColumn(
            "_record", F.explode(self._records(line, n_fields))
        )
        return self._split(records, CAMPAIGN_FIELDS).drop("line", "_record")

    def classify(self, lines: DataFrame, layouts: Layouts | None = None) -> DataFrame:
        """Add ``_kind``, the campaign fields and an array of ``_unknown`` fields to every line.

        Fields map by name if ``layouts`` is given, otherwise by position. Non-records get nulls.
        """
        line = F.col("line")
        is_header, field_names = csv_lines.is_header(line), CAMPAIGN_FIELDS
        fields = list(map(F.col, field_names))
        unknown_fields = F.array().cast("array<string>")
        lines_to_parse = lines
        if layouts:
            lines_to_parse = layouts.attach(lines)
            is_header = F.coalesce(line == F.col("_header"), is_header)
            field_names = [f"_field{position}" for position in range(layouts.n_fields)]
            values = [
                F.get(F.array(*field_names), F.col("_places")[field_index])
                for field_index in range(len(CAMPAIGN_FIELDS) + len(layouts.unknown))
            ]
            fields = [value.alias(name) for name, value in zip(CAMPAIGN_FIELDS, values)]
            unknown_fields = F.array(*values[len(fields) :]).cast("array<string>")
        skip_reason = F.when(csv_lines.is_blank(line), BLANK).when(is_header, HEADER)
        record = F.explode_outer(
            F.when(skip_reason.isNull(), self._records(line, len(field_names)))
        )
        kind = F.when(F.col("_record").isNotNull(), RECORD).otherwise(skip_reason)
        return self._split(
            lines_to_parse.withColumn("_record", record), field_names
        ).select(
            *lines.columns,
            F.coalesce(kind, F.lit(ILL_QUOTED)).alias("_kind"),
            *fields,
            unknown_fields.alias("_unknown"),
        )

    def _records(self, line: Column, n_fields: int) -> Column:
        if self.salvage:
            return F.array(csv_lines.enforce_field_limit(line, self.dialect, n_fields))
        cleaned_line = csv_lines.scrub_quote_runs(line) if self.scrub else line
        return csv_lines.extract_valid_records(cleaned_line, self.dialect, n_fields)

    def _split(self, records: DataFrame, field_names: Sequence[str]) -> DataFrame:
        # The generator blocks predicate pushdown, so downstream filters do not reparse the line.
        fields = F.inline(
            F.array(csv_lines.split_fields(F.col("_record"), self.dialect, field_names))
        )
        restored_fields = {
            name: csv_lines.restore_field(F.col(name)) for name in field_names
        }
        return records.select("*", fields).withColumns(restored_fields)


parse_doubled_quotes = Parser(DOUBLED_QUOTES)
parse_scrubbed_lines = Parser(scrub=True)
parse_permissive = Parser(salvage=True)

PARSERS = {
    "strict": Parser(),
    "doubled-quotes": parse_doubled_quotes,
    "scrubbed": parse_scrubbed_lines,
    "permissive": parse_permissive,
}


def parse_lines(lines: DataFrame, dialect: Dialect = BACKSLASH) -> DataFrame:
    """Replace ``line`` with the parsed campaign fields, dropping lines with malformed quoting."""
    return Parser(dialect)(lines)


def get_parser(name: str) -> Parser:
    """Look up a parser in ``PARSERS`` by name."""
    if name not in PARSERS:
        raise ValueError(f"unknown parser {name!r}; choose from {', '.join(PARSERS)}")
    return PARSERS[name]


def read_exports(spark: SparkSession, path: str, parser: str = "strict") -> DataFrame:
    """Read export files into string columns, using each file's header for column names."""
    line_parser = get_parser(parser)
    records, layouts = parse_by_header(
        files.with_file_metadata(spark.read.text(path)), line_parser
    )
    return expand_unknown_fields(records, layouts.unknown)


def parse_by_header(
    lines_with_metadata: DataFrame, parser: Parser
) -> tuple[DataFrame, Layouts]:
    """Parse complete files from ``with_file_metadata`` into campaign and ``_unknown`` fields."""
    lines = files.add_line_position(lines_with_metadata)
    layouts = Layouts.of(detect_headers(lines), "file")
    records = parser.classify(files.spread(lines), layouts).filter(
        F.col("_kind") == RECORD
    )
    return records.select(*CAMPAIGN_FIELDS, "_unknown"), layouts


def expand_unknown_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Expand ``_unknown`` into trailing columns, appending ``_1`` to empty or conflicting names."""
    existing_names = {name.lower() for name in records.columns}
    new_columns = {}
    for position, name in enumerate(field_names):
        while not name or name in existing_names or name in new_columns:
            name += "_1"
        new_columns[name] = F.col("_unknown")[position]
    return records.withColumns(new_columns).drop("_unknown")


def add_scrubbed_line(lines: DataFrame) -> DataFrame:
    """Add a ``replaced`` column containing the line with consecutive quotes blanked out."""
    return lines.withColumn("replaced", csv_lines.scrub_quote_runs(F.col("line")))


def audit_lines(
    lines: DataFrame, file_column: str, dialect: Dialect = BACKSLASH
) -> DataFrame:
    """Count each file's lines by parse status; the first matching condition takes precedence."""
    line = F.col("line")
    n_fields = F.col("n_fields")
    n_expected = len(CAMPAIGN_FIELDS)
    conditions = {
        "n_blank": csv_lines.is_blank(line),
        "n_header": csv_lines.is_header(line),
        "n_ill_quoted": n_fields.isNull(),
        "n_short": n_fields < n_expected,
        "n_long": n_fields > n_expected,
        "n_complete": n_fields == n_expected,
    }
    return (
        lines.withColumn("n_fields", csv_lines.count_fields(line, dialect))
        .withColumn(
            "kind",
            F.coalesce(
                *(F.when(condition, kind) for kind, condition in conditions.items())
            ),
        )
        .groupBy(file_column)
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in conditions),
        )
    )
