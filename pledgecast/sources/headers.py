"""Header detection and per-file field positions for export files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pledgecast.functions import csv_lines
from pledgecast.operators.lookup import LookupTable
from pledgecast.schemas import CAMPAIGN_FIELDS
from pledgecast.workspace import materialize

_DEFAULT_HEADER = ",".join(CAMPAIGN_FIELDS)


@dataclass(frozen=True)
class Layouts:
    """Each ``file``'s ``header`` and ``names``, the ``unknown`` names, and the maximum field count.

    A file with a null header is assumed to have the campaign fields in their default order.
    """

    files: DataFrame
    file: str
    unknown: list[str]
    n_fields: int
    are_usual: bool
    are_present: bool

    @classmethod
    def of(cls, headers_df: DataFrame, file_col: str) -> "Layouts":
        """Build layouts from a DataFrame with one ``header`` per file."""
        names = F.coalesce(
            csv_lines.parse_header_names(F.col("header")), _default_fields()
        )
        files_df = materialize(
            headers_df.select(file_col, "header", names.alias("names"))
        )
        # Safe to collect: the distinct names become table columns, so their number is bounded.
        header_cols = F.size("names").alias("width"), F.col("header").isNull().alias(
            "is_missing"
        )
        fields_df = files_df.select(
            *header_cols, F.posexplode("names").alias("place", "name")
        )
        fields = fields_df.distinct().collect()
        expected = set(enumerate(CAMPAIGN_FIELDS))
        return cls(
            files_df,
            file_col,
            unknown=sorted({row.name for row in fields} - {*CAMPAIGN_FIELDS}),
            n_fields=max((row.width for row in fields), default=len(expected)),
            are_usual=all(
                row[2:] in expected and row.width == len(expected) for row in fields
            ),
            are_present=not any(row.is_missing for row in fields),
        )

    @classmethod
    def of_stored(cls, lines_df: DataFrame) -> "Layouts":
        """Build layouts from a stored table, with a fast path if all files have the default header.

        The fast-path check compares two positions per file, so it needs no sorting or parsing.
        """
        line, position = F.col("line"), F.col("position")
        is_default = line.isin(
            _DEFAULT_HEADER, _DEFAULT_HEADER.replace("description", "desc")
        )
        has_default_header = (
            F.min(position)
            .eqNullSafe(F.min(F.when(is_default, position)))
            .alias("is_usual")
        )
        headers_df = detect_headers(lines_df)
        if (
            _group_header_candidates(lines_df)
            .agg(has_default_header)
            .filter("NOT is_usual")
            .count()
        ):
            return cls.of(headers_df, "file")
        files_df = headers_df.withColumn("names", _default_fields())
        return cls(
            files_df, "file", [], len(CAMPAIGN_FIELDS), are_usual=True, are_present=True
        )

    def attach(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's ``_header`` and the campaign and unknown field indices (``_places``)."""
        fields = F.lit([*CAMPAIGN_FIELDS, *self.unknown])
        indices = F.transform(
            fields, lambda name: F.array_position("names", name).cast("int") - 1
        )
        added_cols = ["_header", "_places"]
        lookup_df = self.files.select(self.file, "header", indices).toDF(
            self.file, *added_cols
        )
        lookup = LookupTable.measure(
            lookup_df.withColumn("uses", F.lit(1)), self.file, "uses"
        )
        return lookup.attach(lines_df, added_cols, keep_unknown=True)

    def mismatches(self) -> DataFrame:
        """Return files lacking the default header, and their ``missing`` and ``unknown`` fields."""
        names = F.col("names")
        return self.files.filter(
            F.col("header").isNull() | (names != _default_fields())
        ).select(
            self.file,
            "header",
            F.array_except(_default_fields(), names).alias("missing"),
            F.array_except(names, _default_fields()).alias("unknown"),
        )


def detect_headers(lines_df: DataFrame) -> DataFrame:
    """Return each ``file``'s first non-blank line as its ``header`` if it has a known field."""
    first_line = F.min_by("line", "position")
    has_known_field = F.arrays_overlap(
        csv_lines.parse_header_names(first_line), _default_fields()
    )
    return _group_header_candidates(lines_df).agg(
        F.when(has_known_field, first_line).alias("header")
    )


def _group_header_candidates(lines_df: DataFrame) -> GroupedData:
    is_blank = csv_lines.is_blank(F.col("line")).eqNullSafe(True)
    return lines_df.filter(F.col("position").isNotNull() & ~is_blank).groupBy("file")


def _default_fields() -> Column:
    return F.lit(list(CAMPAIGN_FIELDS))
