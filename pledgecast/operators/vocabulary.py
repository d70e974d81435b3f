"""Vocabularies, term counts and TF-IDF weights as tables, for documents with a ``text`` column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.functions.metrics import inverse_document_frequency
from pledgecast.functions.text import mentions_any, run_ends, tokenize
from pledgecast.operators.lookup import LookupTable, get_broadcast_limit, fits_broadcast
from pledgecast.operators.ranking import (
    prune_top_k_candidates,
    rank_all,
    top_k_per_group,
)
from pledgecast.workspace import materialize

# Default maximum vocabulary size, matching Spark's CountVectorizer.
MAX_TERMS = 1 << 18

_NUM_FREQUENT_TERMS = 16


def term_counts(documents: DataFrame, *keys: str) -> DataFrame:
    """Return one row per document and ``term``, with the term's ``count`` in that document.

    Counts are computed within each row by sorting the tokens and taking run lengths. This avoids
    shuffling every token, as grouping by document and term would.
    """
    runs = F.arrays_zip(F.array_distinct("tokens"), F.array_prepend("ends", 0), "ends")
    return (
        documents.select(*keys, F.sort_array(tokenize(F.col("text"))).alias("tokens"))
        .withColumn("ends", run_ends(F.col("tokens")))
        .select(*keys, F.inline(runs).alias("term", "start", "end"))
        .filter(F.col("term").isNotNull())
        .select(
            *keys, "term", (F.col("end") - F.col("start")).cast("bigint").alias("count")
        )
    )


def distinct_terms(documents: DataFrame, *keys: str) -> DataFrame:
    """Return one row per document and distinct ``term``, without a shuffle."""
    terms = F.array_distinct(tokenize(F.col("text")))
    return documents.select(*keys, F.explode(terms).alias("term"))


def term_statistics(
    documents: DataFrame,
    min_tf: int = 1,
    min_df: int = 1,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Compute the corpus term frequency ``tf`` and document frequency ``df`` of each ``term``.

    Terms below either minimum or in ``excluded`` are dropped. Each document emits its tokens
    followed by its distinct tokens, so a single aggregation computes both frequencies.
    """
    exploded = F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
        "position", "term"
    )
    is_occurrence = F.col("position") < F.col("n_tokens")
    term_stats = (
        documents.select(tokenize(F.col("text")).alias("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
        .select("n_tokens", exploded)
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("tf"),
            F.count_if(~is_occurrence).alias("df"),
        )
        .filter((F.col("tf") >= min_tf) & (F.col("df") >= min_df))
    )
    return exclude_terms(term_stats, excluded)


def exclude_terms(term_stats: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Drop rows whose ``term`` is in ``excluded``, if provided."""
    return (
        term_stats
        if excluded is None
        else term_stats.join(excluded, "term", "left_anti")
    )


def is_top_term(term_stats: DataFrame, max_terms: int) -> Column:
    """Build a predicate for the top ``max_terms`` rows by ``tf`` of materialized ``term_stats``.

    Sorting with such a large limit would pull that many rows from every partition into one task.
    Instead a histogram finds the cutoff ``tf``, and only ties at the cutoff are ranked by term.
    """
    tf = F.col("tf")
    histogram = (
        term_stats.groupBy(tf).count().orderBy(tf.desc()).limit(max_terms).toArrow()
    )
    remaining = max_terms
    for bucket in histogram.to_pylist():
        if bucket["count"] >= remaining:
            tied = rank_all(
                term_stats.filter(tf == bucket["tf"]).select("term"), ["term"], "place"
            )
            (cutoff,) = tied.filter(F.col("place") == remaining).collect()
            return (tf > bucket["tf"]) | (
                (tf == bucket["tf"]) & (F.col("term") <= cutoff.term)
            )
        remaining -= bucket["count"]
    return F.lit(True)


def fit_vocabulary(
    documents: DataFrame,
    min_tf: int = 1,
    min_df: int = 1,
    excluded: DataFrame | None = None,
    max_terms: int | None = MAX_TERMS,
) -> LookupTable:
    """Fit a vocabulary of ``term``, ``tf`` and ``df``. A ``min_tf`` of 2 excludes hapaxes."""
    terms = LookupTable.build(
        term_statistics(documents, min_tf, min_df, excluded), "term", "df"
    )
    if max_terms is None or terms.n_rows <= max_terms:
        return terms
    in_vocabulary = is_top_term(terms.table, max_terms)
    return LookupTable.build(terms.table.filter(in_vocabulary), "term", "df")


def add_term_index(term_stats: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index``, ordered by descending ``tf`` and then by term."""
    ranked = rank_all(term_stats, [F.desc("tf"), "term"], "term_index")
    return ranked.withColumn("term_index", F.col("term_index") - 1)


def idf(corpus: DataFrame, doc_freq: Column | None = None) -> Column:
    """Return the IDF for a document frequency computed on ``corpus`` (column ``df`` by default)."""
    doc_freq = F.col("df") if doc_freq is None else doc_freq
    return inverse_document_frequency(doc_freq, corpus.agg(F.count("*")).scalar())


def count_vectorize(
    documents: DataFrame, key_col: str, vocabulary: LookupTable
) -> DataFrame:
    """Return the ``count`` of every in-vocabulary ``term`` that occurs in each document."""
    return vocabulary.attach(term_counts(documents, key_col), [])


def tfidf(
    documents: DataFrame,
    key_col: str,
    vocabulary: LookupTable,
    excluded: DataFrame | None = None,
    has_all_terms: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the TF-IDF ``weight`` per document and term, for a vocabulary fit on ``documents``.

    If the vocabulary is too large to broadcast, a small list of its ``excluded`` terms is filtered
    out first, since stop words make up much of the shuffle. To weight only a subset of the
    documents' ``term_counts``, pass that subset as ``counts``.
    """
    counts = term_counts(documents, key_col) if counts is None else counts
    if excluded is not None and vocabulary.n_bytes > get_broadcast_limit(
        documents.sparkSession
    ):
        counts = exclude_terms(
            counts, F.broadcast(excluded) if fits_broadcast(excluded) else None
        )
    joined = vocabulary.attach(counts, ["df"], unknown_are_rare=has_all_terms)
    return joined.select(
        key_col, "term", (F.col("count") * idf(documents)).alias("weight")
    )


def top_terms(documents: DataFrame, key_col: str, k: int) -> DataFrame:
    """Return each document's top ``k`` terms by TF-IDF weight, using the full vocabulary."""
    terms = fit_vocabulary(documents, max_terms=None)
    candidates = _top_k_candidate_counts(documents, key_col, terms, k)
    weights = tfidf(documents, key_col, terms, has_all_terms=True, counts=candidates)
    return top_k_per_group(weights, key_col, k, [F.desc("weight"), "term"], "term_rank")


def vocabulary_coverage(
    documents: DataFrame,
    key_col: str,
    min_dfs: Sequence[int],
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Count vocabulary terms, their occurrences and uncovered documents for each ``min_df``.

    Each term has a bitmask with one bit per vocabulary, so one extra text scan evaluates them all.
    """
    bits = {min_df: 1 << position for position, min_df in enumerate(min_dfs)}
    terms = _build_vocabulary_bitmasks(documents, bits, max_terms)
    document_masks = _build_coverage_bitmasks(
        documents, key_col, terms, sum(bits.values())
    )
    masks = terms.table.unionByName(document_masks, allowMissingColumns=True)
    is_term = F.col("tf").isNotNull()

    def build_totals(min_df: int) -> Column:
        has_bit = F.zeroifnull("bits").bitwiseAND(bits[min_df]) != 0
        return F.struct(
            F.lit(min_df).alias("min_df"),
            F.count_if(is_term & has_bit).alias("n_terms"),
            F.zeroifnull(F.sum(F.when(has_bit, F.col("tf")))).alias("n_occurrences"),
            F.count_if(~is_term & ~has_bit).alias("n_uncovered"),
        )

    return masks.agg(F.array(*map(build_totals, bits)).alias("totals")).select(
        F.inline("totals")
    )


def _top_k_candidate_counts(
    documents: DataFrame, key_col: str, terms: LookupTable, k: int
) -> DataFrame:
    """Return term counts that may rank in a document's top ``k``, given all corpus ``terms``.

    The most frequent terms are broadcast, so their weights are exact. Any other term has a ``df``
    between 1 and the cutoff, which bounds its weight. Terms are thus pruned map-side, leaving only
    each document's top ``k`` and the rare terms that might outrank them to be shuffled and sorted.
    Pruning is not worth the overhead when all the counts fit within the broadcast limit.
    """
    if terms.n_uses * terms.n_bytes <= terms.n_rows * get_broadcast_limit(
        documents.sparkSession
    ):
        return term_counts(documents, key_col)

    def estimate_weight(default_doc_freq: int) -> Column:
        return F.col("count") * idf(
            documents, F.coalesce("df", F.lit(default_doc_freq))
        )

    cutoff = terms.broadcast_cutoff()
    frequent_terms = terms.table.filter(F.col("df") > cutoff) if cutoff else terms.table
    numbered = documents.withColumn("_document", F.monotonically_increasing_id())
    with_bounds = (
        term_counts(numbered, key_col, "_document")
        .join(F.broadcast(frequent_terms.select("term", "df")), "term", "left")
        .withColumns({"_least": estimate_weight(cutoff), "_most": estimate_weight(1)})
        .drop("df")
    )
    candidates = prune_top_k_candidates(
        with_bounds, "_document", k, "_least", "_most", "term"
    )
    return candidates.select(key_col, "term", "count")


def _build_vocabulary_bitmasks(
    documents: DataFrame, bits: dict[int, int], max_terms: int
) -> LookupTable:
    """Return the union of the vocabularies, with each term's membership bitmask in ``bits``."""
    term_stats = materialize(term_statistics(documents, min_df=min(bits)))

    def build_membership_bit(min_df: int) -> Column:
        meets_min_df = F.col("df") >= min_df
        in_vocabulary = meets_min_df & is_top_term(
            term_stats.filter(meets_min_df), max_terms
        )
        return F.when(in_vocabulary, bits[min_df]).otherwise(0)

    tasks = [partial(build_membership_bit, min_df) for min_df in bits]
    term_masks = term_stats.withColumn(
        "bits", sum(run_concurrently(documents.sparkSession, tasks))
    )
    return LookupTable.build(term_masks.filter(F.col("bits") != 0), "term", "df")


def _build_coverage_bitmasks(
    documents: DataFrame, key_col: str, terms: LookupTable, full_mask: int
) -> DataFrame:
    """Return possibly uncovered documents, with a ``bits`` mask of the vocabularies covering each.

    Nearly all documents contain one of the most frequent terms and are skipped before tokenization.
    """
    shared_terms = terms.table.filter(F.col("bits") == full_mask)
    frequent_terms = [
        row.term for row in shared_terms.orderBy(F.desc("df")).take(_NUM_FREQUENT_TERMS)
    ]
    candidates = documents.filter(~mentions_any(F.col("text"), frequent_terms))
    occurrences = candidates.select(
        key_col, F.explode_outer(tokenize(F.col("text"))).alias("term")
    )
    joined = terms.attach(occurrences, ["bits"], keep_unknown=True)
    return joined.groupBy(key_col).agg(F.bit_or("bits").alias("bits"))
