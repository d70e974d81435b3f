"""Data quality profiling for the exports processed by a cleaning run."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.jobs.reports import Report, collect_rows
from pledgecast.operators import cleaning, quality
from pledgecast.operators.quality import FREQUENCY_TABLES, TOP_CODES, TOP_VALUES
from pledgecast.operators.ranking import most_frequent_first, top_k_per_group
from pledgecast.schemas import CAMPAIGN_FIELDS
from pledgecast.sources.exports import BLANK, HEADER, ILL_QUOTED, RECORD
from pledgecast.sources.headers import Layouts
from pledgecast.workspace import materialize

_PREVIEW_ROWS = 5
_CODE_TABLES = ("currencies_without_country", "country_currency_pairs")


def profile_exports(
    lines: DataFrame, cleaned: DataFrame, layouts: Layouts, run: str
) -> Report:
    """Profile the materialized, classified and typed ``lines`` and the resulting ``cleaned`` rows.

    Unbounded tables are written in full as JSON Lines under the ``run`` directory. The report
    previews their first rows and lists their paths and row counts under ``whole_tables``.
    """
    kind = F.col("_kind")
    records = lines.filter(kind == RECORD).drop("line", "_kind", "_unknown")
    malformed_df = lines.filter(kind == ILL_QUOTED).select(layouts.file, "line")
    summary_builders = {
        "numbers": partial(quality.number_summary, records),
        "funnel": partial(quality.funnel, records),
        "some_ill_quoted_lines": partial(malformed_df.limit, _PREVIEW_ROWS),
        "some_typed_rows": partial(records.limit, _PREVIEW_ROWS),
        "some_cleaned_rows": partial(cleaned.limit, _PREVIEW_ROWS),
    }
    frequencies, mismatches, kind_counts, *summary_rows = run_concurrently(
        lines.sparkSession,
        [
            partial(_build_frequency_tables, records, f"{run}/frequencies"),
            partial(_build_header_mismatch_table, layouts, f"{run}/mismatched_headers"),
            lines.groupBy(kind).count().collect,
            *(partial(_collect_table, build) for build in summary_builders.values()),
        ],
    )
    previews = [*frequencies, mismatches]
    summaries = dict(zip(summary_builders, summary_rows))
    line_counts = Counter(dict(kind_counts))
    unknown_output_cols = cleaned.columns[len(cleaned.columns) - len(layouts.unknown) :]
    return {
        "n_blank_lines": line_counts[BLANK],
        "n_header_lines": line_counts[HEADER],
        "n_data_lines": line_counts[RECORD] + line_counts[ILL_QUOTED],
        "n_ill_quoted": line_counts[ILL_QUOTED],
        "n_rows": line_counts[RECORD],
        "n_columns": len(CAMPAIGN_FIELDS) + len(layouts.unknown),
        "schema": [
            _describe_column(name) for name in (*CAMPAIGN_FIELDS, *layouts.unknown)
        ],
        "unknown_columns": dict(zip(layouts.unknown, unknown_output_cols)),
        **{preview.title: preview.first_rows for preview in previews},
        "whole_tables": [preview.describe() for preview in previews if preview.n_rows],
        **summaries,
        "n_cleaned": summaries["funnel"][-1]["n_kept"],
    }


class _TablePreview(NamedTuple):
    title: str
    first_rows: list[Report]
    n_rows: int
    path: str

    def describe(self) -> Report:
        n_shown = len(self.first_rows)
        return {
            "title": self.title,
            "n_rows": self.n_rows,
            "n_shown": n_shown,
            "path": self.path,
        }


def _collect_table(build: Callable[[], DataFrame]) -> list[Report]:
    return collect_rows(build())


def _build_frequency_tables(records: DataFrame, path: str) -> list[_TablePreview]:
    counts_df = materialize(quality.frequency_counts(records))
    sort_order = most_frequent_first(*chain(*FREQUENCY_TABLES.values()))
    top_rows, table_sizes, _ = run_concurrently(
        records.sparkSession,
        [
            top_k_per_group(
                counts_df, "title", TOP_CODES, sort_order, "value_rank"
            ).collect,
            counts_df.groupBy("title")
            .agg(F.struct(F.count("*"), F.sum("count")))
            .collect,
            partial(counts_df.write.partitionBy("title").json, path),
        ],
    )

    def build_preview(title: str, key_cols: list[str]) -> _TablePreview:
        n_rows, total = dict(table_sizes).get(title, (0, 0))
        ranked_rows = sorted(
            (row for row in top_rows if row["title"] == title),
            key=lambda r: r.value_rank,
        )
        preview_rows = [
            {name: row[name] for name in (*key_cols, "count", "value_rank")}
            | ({"share": row["count"] / total} if title == "class_balance" else {})
            for row in ranked_rows[: TOP_CODES if title in _CODE_TABLES else TOP_VALUES]
        ]
        return _TablePreview(title, preview_rows, n_rows, f"{path}/title={title}")

    return [
        build_preview(title, key_cols) for title, key_cols in FREQUENCY_TABLES.items()
    ]


def _build_header_mismatch_table(layouts: Layouts, path: str) -> _TablePreview:
    if layouts.are_usual and layouts.are_present:
        return _TablePreview("mismatched_headers", [], 0, path)
    mismatches_df = layouts.mismatches()
    mismatches_df.write.json(path)
    preview_rows = collect_rows(mismatches_df.orderBy(layouts.file).limit(TOP_VALUES))
    return _TablePreview(
        "mismatched_headers", preview_rows, mismatches_df.count(), path
    )


def _describe_column(name: str) -> Report:
    data_type = "int" if name in cleaning.INTEGER_FIELDS else "string"
    return {"column": name, "as_read": "string", "typed": data_type}
