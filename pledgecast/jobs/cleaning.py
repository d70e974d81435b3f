"""Jobs that clean CSV exports into the feature table and handle rejected records."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.jobs.export_profile import profile_exports
from pledgecast.jobs.reports import Report, write_report, collect_rows
from pledgecast.operators import cleaning, profiling, upserts
from pledgecast.sources import exports as export_files
from pledgecast.sources import files
from pledgecast.sources.headers import Layouts
from pledgecast.sources.outputs import replace_parquet, replacing, write_rows
from pledgecast.workspace import scratch_table


def clean_exports(
    spark: SparkSession, exports: str, output: str, *, parser: str = "strict"
) -> Report:
    """Clean CSV exports, replace the Parquet output, and return a data quality report.

    Columns are mapped by each file's header, and unknown columns pass through. Exports in the
    standard layout are read once; any other header triggers a second, header-aware pass.
    """
    csv_parser = export_files.get_parser(parser)
    lines = files.spread(
        files.add_line_position(files.with_file_metadata(spark.read.text(exports)))
    )
    with replacing(spark, output) as run_dir:
        with _parse_and_cast_lines(lines, csv_parser) as typed_df:
            layouts = Layouts.of_stored(typed_df)
            if layouts.are_usual:
                return _write_output_and_report(
                    typed_df.drop("position"), layouts, run_dir, output, "file"
                )
        with _parse_and_cast_lines(lines, csv_parser, layouts) as typed_df:
            return _write_output_and_report(
                typed_df.drop("position"), layouts, run_dir, output, "file"
            )


def clean_lines(
    spark: SparkSession, lines: str, output: str, *, parser: str = "strict"
) -> Report:
    """Run the clean job on exports stored as Parquet with file_id, line_no and line columns.

    Line 1 of each file is its header. Cleaned rows keep their file ids and line numbers.
    """
    csv_parser = export_files.get_parser(parser)
    lines_df = files.read_parquet(spark, lines).select("file_id", "line_no", "line")
    with replacing(spark, output) as run_dir:
        headers_df = lines_df.filter(F.col("line_no") == 1).withColumnRenamed(
            "line", "header"
        )
        layouts = Layouts.of(headers_df.dropDuplicates(["file_id"]), "file_id")
        with _parse_and_cast_lines(
            files.spread(lines_df), csv_parser, layouts
        ) as typed_df:
            return _write_output_and_report(typed_df, layouts, run_dir, output)


def prepare_records(spark: SparkSession, records: str, output: str) -> Report:
    """Clean and deduplicate unlabelled raw Parquet records, and write them for scoring."""
    unlabelled_df = cleaning.prepare_unlabelled(
        files.spread(files.read_parquet(spark, records))
    )
    return {"output": replace_parquet(unlabelled_df.distinct(), output)}


def audit_exports(spark: SparkSession, exports: str, output: str) -> Report:
    """Write the number of complete and malformed lines in each export file."""
    lines = files.read_lines(spark, exports, with_file=True)
    path = replace_parquet(export_files.audit_lines(lines, "file"), output)
    counts_df = spark.read.parquet(path).drop("file")
    totals_df = counts_df.agg(*(F.sum(name).alias(name) for name in counts_df.columns))
    return {"all_files": collect_rows(totals_df), "output": path}


def scrub_exports(spark: SparkSession, exports: str, output: str) -> Report:
    """Write each export line and a copy with repeated quotes removed to a new CSV directory."""
    files.write_csv(
        export_files.add_scrubbed_line(files.read_lines(spark, exports)), output
    )
    return {"output": output}


def quarantine_records(spark: SparkSession, records: str, output: str) -> Report:
    """Write the raw Parquet records that fail cleaning, along with their rejection reasons."""
    rejected_df = cleaning.rejected(files.spread(files.read_parquet(spark, records)))
    path = replace_parquet(rejected_df, output)
    counts_df = profiling.value_counts(
        spark.read.schema(rejected_df.schema).parquet(path), "reason"
    )
    return {"reasons": collect_rows(counts_df), "output": path}


def upsert_records(spark: SparkSession, records: str, table: str) -> Report:
    """Upsert a batch of raw Parquet records into the table of current, cleaned campaigns."""
    upserts.upsert_campaigns(files.read_parquet(spark, records), table)
    return {"table": table}


def snapshot_campaigns(spark: SparkSession, table: str, output: str) -> Report:
    """Write a snapshot of the upserted campaign table as a feature table for training."""
    return {"output": replace_parquet(upserts.read_campaigns(spark, table), output)}


@contextmanager
def _parse_and_cast_lines(
    lines: DataFrame, parser: export_files.Parser, layouts: Layouts | None = None
) -> Iterator[DataFrame]:
    """Parse, cast and materialize the lines once for reuse by the output and all reports.

    The raw line is retained only for rejected rows.
    """
    typed_df = cleaning.parse_numeric_fields(parser.classify(lines, layouts))
    rejected_line = F.when(~cleaning.passes_rules().eqNullSafe(True), F.col("line"))
    with scratch_table(typed_df.withColumn("line", rejected_line)) as materialized_df:
        yield materialized_df


def _write_output_and_report(
    typed_df: DataFrame, layouts: Layouts, run_dir: str, output: str, *drop_cols: str
) -> Report:
    spark = typed_df.sparkSession
    valid_df = typed_df.filter(cleaning.passes_rules()).drop(
        "line", "_kind", *drop_cols
    )
    cleaned_df = export_files.expand_unknown_fields(
        cleaning.prepare_typed(valid_df), layouts.unknown
    )
    _, profile = run_concurrently(
        spark,
        [
            partial(write_rows, cleaned_df, run_dir),
            partial(profile_exports, typed_df, cleaned_df, layouts, run_dir),
        ],
    )
    report = {**profile, "output": output}
    write_report(spark, report, run_dir)
    return report
