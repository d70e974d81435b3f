"""Tests for size-limited vocabularies against a pure-Python reference, and for very long texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import tokens, vocabulary
from pledgecast.sources.tables import read_table, create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.exact_model import tokenize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def campaigns(spark, tiny_dir):
    return read_table(spark, tiny_dir, "training_campaigns")


@pytest.fixture(scope="module")
def documents(campaigns):
    return [tokenize(row.text) for row in campaigns.collect()]


def expected_vocabulary(documents, min_df, max_terms):
    term_freq = Counter(term for document in documents for term in document)
    doc_freq = Counter(term for document in documents for term in set(document))
    ranked = sorted(
        (term for term in term_freq if doc_freq[term] >= min_df),
        key=lambda term: (-term_freq[term], term),
    )
    return [(term, term_freq[term], doc_freq[term]) for term in ranked[:max_terms]]


@pytest.mark.parametrize("max_terms", [1, 300, 1000, 100_000])
def test_max_terms_keeps_most_frequent_terms_and_breaks_ties(
    campaigns, documents, max_terms
):
    fitted = vocabulary.fit_vocabulary(campaigns, max_terms=max_terms)
    assert_same_rows(
        fitted.table.collect(), expected_vocabulary(documents, 1, max_terms)
    )


@pytest.mark.parametrize("max_terms", [2, 400])
def test_coverage_respects_max_terms_for_each_min_df(campaigns, documents, max_terms):
    expected = []
    for min_df in (1, 5, 90, 1000):
        term_freq = {
            term: count
            for term, count, _ in expected_vocabulary(documents, min_df, max_terms)
        }
        uncovered_count = sum(
            term_freq.keys().isdisjoint(document) for document in documents
        )
        expected.append(
            (min_df, len(term_freq), sum(term_freq.values()), uncovered_count)
        )
    coverage_df = vocabulary.vocabulary_coverage(
        campaigns, "row_id", (1, 5, 90, 1000), max_terms
    )
    assert_same_rows(coverage_df.collect(), expected)


def test_long_text_is_not_truncated(spark):
    text = " ".join(f"w{i} Again" for i in range(150_000))
    documents_df = create_small_dataframe(
        spark, "id int, text string", [(1, text), (2, "")]
    )
    count_histogram_df = (
        vocabulary.term_counts(documents_df, "id")
        .groupBy(F.col("count").alias("n"))
        .count()
    )
    assert dict(count_histogram_df.collect()) == {1: 150_000, 150_000: 1}
    repeated_tokens_df = (
        tokens.remove_hapax(documents_df, "id")
        .orderBy("id")
        .select("tokens", "n_removed")
    )
    assert repeated_tokens_df.collect() == [(["again"] * 150_000, 150_000), ([], 0)]


def test_spark_default_stop_words_are_available(spark):
    assert {"the", "of"} <= {
        row.term for row in tokens.default_stop_terms(spark).collect()
    }
