"""Tokenization and removal of stop words and hapaxes (terms that occur once in the corpus)."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.text import TOKEN_PATTERN, drop_positions, tokenize
from pledgecast.operators.lookup import (
    LookupTable,
    get_broadcast_limit,
    estimate_row_bytes,
)
from pledgecast.operators.vocabulary import exclude_terms
from pledgecast.sources.tables import create_small_dataframe

# Stop word lists up to this size are inlined in the query as literals.
_MAX_INLINE_BYTES = 256 << 10


def add_tokens(documents: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Tokenize ``text`` into a ``tokens`` column, preserving order and duplicates."""
    return documents.withColumn("tokens", tokenize(F.col("text"), pattern))


def stop_terms(stop_words: DataFrame, language: str = "english") -> DataFrame:
    """Return the distinct lowercased stop words for a language, as ``term``."""
    filtered = stop_words.filter(
        (F.col("lang") == language) & F.col("word").isNotNull()
    )
    return filtered.select(F.lower("word").alias("term")).distinct()


def default_stop_terms(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's default stop words for a language, as ``term``."""
    return create_small_dataframe(
        spark, "term string", zip(StopWordsRemover.loadDefaultStopWords(language))
    )


def hapax_terms(documents: DataFrame, key_col: str) -> DataFrame:
    """Return each ``term`` occurring once in the corpus, with its document key and ``position``."""
    return (
        _explode_tokens(add_tokens(documents), key_col)
        .groupBy("term")
        .agg(
            F.count("*").alias("tf"),
            F.min(key_col).alias(key_col),
            F.min("position").alias("position"),
        )
        .filter(F.col("tf") == 1)
        .drop("tf")
    )


def remove_hapax(
    documents: DataFrame,
    key_col: str,
    count_col: str = "n_removed",
    allowlist: DataFrame | None = None,
) -> DataFrame:
    """Add ``tokens`` with hapaxes removed, and record the number removed in ``count_col``.

    About half of all terms are hapaxes, so they are never collected or broadcast. Instead their
    positions are joined back to the documents on ``key_col``, which must be unique. Terms in
    ``allowlist`` are retained.
    """
    hapaxes = exclude_terms(hapax_terms(documents, key_col), allowlist)
    # Tokenize after the join, since the text is half the size of its token array.
    return _remove_tokens_at_positions(
        add_tokens(_join_removal_positions(documents, hapaxes, key_col)), count_col
    )


def remove_terms(
    documents: DataFrame, terms: DataFrame, key_col: str, count_col: str = "n_removed"
) -> DataFrame:
    """Remove ``terms`` from ``tokens``, and record the number removed in ``count_col``.

    A small term list is inlined in an array filter. A larger one is joined to the exploded tokens.
    """
    max_bytes = min(_MAX_INLINE_BYTES, get_broadcast_limit(documents.sparkSession))
    if (
        terms.agg(F.zeroifnull(F.sum(estimate_row_bytes(terms)))).first()[0]
        <= max_bytes
    ):
        term_list = [row.term for row in terms.collect()]
        filtered_tokens = F.filter("tokens", lambda token: ~token.isin(term_list))
        return _replace_tokens(
            documents.withColumn("_kept", filtered_tokens), count_col
        )

    occurrences = _explode_tokens(documents, key_col)
    matched_counts = (
        occurrences.groupBy("term").count().join(terms, "term", "left_semi")
    )
    to_remove = LookupTable.build(matched_counts, "term", "count").attach(
        occurrences, []
    )
    return _remove_tokens_at_positions(
        _join_removal_positions(documents, to_remove, key_col), count_col
    )


def _explode_tokens(documents: DataFrame, key_col: str) -> DataFrame:
    # For an inner explode Spark adds an array size filter, which would tokenize two more times.
    exploded = documents.select(
        key_col, F.posexplode_outer("tokens").alias("position", "term")
    )
    return exploded.filter(F.col("term").isNotNull())


def _join_removal_positions(
    documents: DataFrame, occurrences: DataFrame, key_col: str
) -> DataFrame:
    # The size of each collected list is bounded by the document's token count.
    positions = occurrences.groupBy(key_col).agg(
        F.collect_list("position").alias("_cuts")
    )
    return documents.join(positions, key_col, "left")


def _remove_tokens_at_positions(documents: DataFrame, count_col: str) -> DataFrame:
    tokens = F.col("tokens")
    positions = F.col("_cuts")
    filtered_tokens = F.when(positions.isNull(), tokens).otherwise(
        drop_positions(tokens, positions)
    )
    return _replace_tokens(
        documents.withColumn("_kept", filtered_tokens).drop("_cuts"), count_col
    )


def _replace_tokens(documents: DataFrame, count_col: str) -> DataFrame:
    updates = {count_col: F.size("tokens") - F.size("_kept"), "tokens": F.col("_kept")}
    return documents.withColumns(updates).drop("_kept")
