"""Tests that top TF-IDF terms per document match a Python reference across broadcast thresholds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import vocabulary
from pledgecast.operators.lookup import BROADCAST_SETTING, fits_broadcast
from pledgecast.sources.tables import create_small_dataframe
from tests.support.compare import assert_same_rows
from tests.support.exact_model import tokenize
from tests.support.frames import settings, count_shuffled_rows

SCHEMA = "id int, text string"

# Broadcast size of one vocabulary row in bytes, excluding the term's characters.
ROW_BYTES = 56


def prose():
    """Generate synthetic documents with Zipf-distributed word frequencies."""
    rng = random.Random(7)
    words = [f"w{rank}" for rank in range(3000)]
    weights = [1 / (rank + 1) for rank in range(3000)]
    return [
        (doc_id, " ".join(rng.choices(words, weights, k=2 * doc_id)))
        for doc_id in range(300)
    ]


def copies():
    """Generate identical synthetic documents in which all terms have the same TF-IDF weight."""
    return [(doc_id, " ".join(f"w{i}" for i in range(400))) for doc_id in range(100)]


def expected_top_terms(rows, k):
    term_counts = [(doc_id, Counter(tokenize(text or ""))) for doc_id, text in rows]
    doc_freq = Counter(term for _, terms in term_counts for term in terms)
    weights = defaultdict(list)
    for doc_id, terms in term_counts:
        for term, tf in terms.items():
            weights[doc_id].append(
                (-tf * math.log((len(rows) + 1) / (doc_freq[term] + 1)), term)
            )
    return [
        (doc_id, term, -neg_weight, rank)
        for doc_id, terms in weights.items()
        for rank, (neg_weight, term) in enumerate(sorted(terms)[:k], 1)
    ]


def count_rare_term_occurrences(doc_freq, max_bytes):
    """Sum the document frequencies of terms excluded from the broadcast.

    The document frequency cutoff doubles until the terms above it fit in ``max_bytes``.
    """
    cutoff = 1
    while (
        sum(ROW_BYTES + len(term) for term in doc_freq if doc_freq[term] > cutoff)
        > max_bytes
    ):
        cutoff *= 2
    return sum(freq for freq in doc_freq.values() if freq <= cutoff)


@pytest.mark.parametrize(
    ("corpus", "budget"), [(prose, "40000"), (prose, "175000"), (copies, "40000")]
)
def test_only_candidate_terms_are_shuffled(spark, corpus, budget):
    rows = [*corpus(), (-1, " ".join(f"w{i}" for i in range(3000)))]
    with settings(
        spark, {BROADCAST_SETTING: budget, "spark.sql.adaptive.enabled": "false"}
    ):
        top_terms_df = vocabulary.top_terms(
            create_small_dataframe(spark, SCHEMA, rows), "id", 5
        )
        assert_same_rows(top_terms_df.collect(), expected_top_terms(rows, 5))
    doc_freq = Counter(term for _, text in rows for term in set(tokenize(text)))
    n_candidates = 5 * len(rows) + count_rare_term_occurrences(doc_freq, int(budget))
    # The vocabulary is shuffled once; candidates are shuffled twice, by term and then by document.
    assert 0 < count_shuffled_rows(top_terms_df) <= len(doc_freq) + 2 * n_candidates


@pytest.mark.parametrize("budget", ["0", "4000", "100000", "400000", "100000000"])
@pytest.mark.parametrize(("k", "batch_rows"), [(1, "10000"), (5, "37")])
def test_top_terms_match_reference_at_any_broadcast_threshold(
    spark, budget, k, batch_rows
):
    edge_rows = [
        (-1, None),
        (-2, "?!"),
        (-3, "W0 w0"),
        (None, "a b c w1"),
        (None, "c d e f g h w2"),
    ]
    rows = [*prose(), *edge_rows, *prose()[20:30], *copies()[:3]]
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with settings(spark, {BROADCAST_SETTING: budget} | arrow_conf):
        actual = vocabulary.top_terms(
            create_small_dataframe(spark, SCHEMA, rows), "id", k
        ).collect()
    assert_same_rows(actual, expected_top_terms(rows, k))


@pytest.mark.parametrize("budget", ["0", "4000", "100000"])
def test_terms_fit_broadcast_at_cutoff_but_not_at_half_cutoff(spark, budget):
    vocab = vocabulary.fit_vocabulary(create_small_dataframe(spark, SCHEMA, prose()))
    with settings(spark, {BROADCAST_SETTING: budget}):
        cutoff = vocab.broadcast_cutoff()
        assert fits_broadcast(vocab.table.filter(F.col("df") > cutoff))
        assert not fits_broadcast(vocab.table.filter(F.col("df") > cutoff / 2))
