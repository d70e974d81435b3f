"""Remove boilerplate lines shared across many sites, such as notices and licence lines.

The distinct site count of each line hash is estimated with a HyperLogLog sketch. Sketches support
partial aggregation, so even a line that appears on every page costs one small row per task. An
exact count is computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.text import drop_positions
from pledgecast.llm.frames import unique_column_name, join_lookup, with_hot_keys
from pledgecast.operators.lookup import LookupTable
from pledgecast.workspace import materialize

MIN_SITES = 10

# HyperLogLog's relative standard error is this factor divided by sqrt(number of registers).
_ERROR_FACTOR = 1.04
_MARGIN_STANDARD_ERRORS = 6
_HOT_KEY_ROWS = 10_000
_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    removed: str = "n_removed",
    min_sites: int = MIN_SITES,
    spare_copies: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs
    and carriage returns. Blank lines are kept, as are lines found on only a few sites, regardless
    of frequency. The ``removed`` column holds the number of lines removed and overwrites any
    existing column of that name. Other columns pass through unchanged.

    A document made up entirely of boilerplate becomes blank. It may also be a syndicated article:
    set ``spare_copies`` to leave it intact so that near-duplicate removal can keep one copy.

    Returns one row per input row. Null texts stay null. Rows with a null site are cleaned but do
    not contribute to site counts. ``key`` only distributes the work and may be null or duplicated.
    """
    document_hash = F.unhex(F.md5(F.concat_ws(" ", F.hash(key), text)))
    occurrences = materialize(
        documents.select(
            document_hash.alias("document"),
            F.col(site).alias("site"),
            _split_lines(text),
        )
        .select(
            "document", "site", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumns(
            {
                "site": _hash_or_null(F.col("site")),
                "line": _hash_or_null(_normalize_line(F.col("line"))),
            }
        )
        .filter(F.col("line").isNotNull())
    )
    boilerplate_positions = (
        filter_common_lines(occurrences, min_sites, sketch_bits)
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"), F.count("*").alias("n_rows"))
    )
    temp_name = unique_column_name(documents, removed)
    lookup = with_hot_keys(
        LookupTable.build(boilerplate_positions, "document", "n_rows"),
        documents,
        document_hash,
    )
    joined = join_lookup(documents, document_hash, lookup, ["positions"], temp_name)
    removal = F.col(temp_name)
    return (
        joined.withColumn(
            temp_name, _remove_lines(text, removal["positions"], spare_copies)
        )
        .withColumns(
            {
                text: F.coalesce(removal["text"], text),
                removed: F.zeroifnull(removal["n_lines"]),
            }
        )
        .drop(temp_name)
    )


def filter_common_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Filter materialized rows to those whose ``line`` occurs on at least ``min_sites`` sites."""
    relative_error = (
        _MARGIN_STANDARD_ERRORS * _ERROR_FACTOR / math.sqrt(1 << sketch_bits)
    )
    margin = max(min_sites * relative_error, 1)
    n_sites = F.col("n_sites")
    is_candidate = n_sites >= min_sites - margin
    is_above_margin = n_sites > min_sites + margin

    def count_sites_per_line(df: DataFrame, count_expr: Column) -> DataFrame:
        return df.groupBy("line").agg(
            count_expr.alias("n_sites"), F.count("*").alias("n_rows")
        )

    # Also include very frequent lines found on few sites, so the join knows all of its hot keys.
    estimates = count_sites_per_line(
        occurrences, F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    )
    candidate_or_hot_lines = estimates.filter(
        is_candidate | (F.col("n_rows") > _HOT_KEY_ROWS)
    )
    estimate_lookup = LookupTable.build(candidate_or_hot_lines, "line", "n_rows")
    candidates = materialize(
        estimate_lookup.attach(occurrences, ["n_sites"], unknown_are_rare=True).filter(
            is_candidate
        )
    )
    exact_counts = count_sites_per_line(
        candidates.filter(~is_above_margin), F.count_distinct("site")
    )
    count_lookup = LookupTable.build(
        estimate_lookup.table.filter(is_above_margin).union(exact_counts),
        "line",
        "n_rows",
    )
    with_counts = count_lookup.attach(
        candidates.drop("n_sites"), ["n_sites"], unknown_are_rare=True
    )
    return with_counts.filter(n_sites >= min_sites)


def _split_lines(text: str) -> Column:
    return F.split(text, "\n").alias("lines")


def _normalize_line(line: Column) -> Column:
    return F.nullif(F.btrim(line, F.lit(_TRIM_CHARS)), F.lit(""))


def _hash_or_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _remove_lines(text: str, positions: Column, spare_copies: bool) -> Column:
    """Return a struct of the cleaned ``text`` and ``n_lines`` removed, or null if unchanged."""

    def drop_lines(lines: Column) -> Column:
        cleaned_text = F.array_join(drop_positions(lines, positions), "\n")
        return F.struct(
            cleaned_text.alias("text"),
            F.size(positions).cast("bigint").alias("n_lines"),
        )

    # Wrap in a single-element array so the text is split once rather than once per line.
    result = F.transform(F.array(_split_lines(text)), drop_lines)
    if spare_copies:
        result = F.filter(
            result,
            lambda cleaned: F.btrim(cleaned["text"], F.lit(f"{_TRIM_CHARS}\n")) != "",
        )
    return F.when(positions.isNotNull(), F.get(result, 0))
