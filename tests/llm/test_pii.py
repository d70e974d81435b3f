"""Test PII detection. All addresses and numbers in this file are synthetic."""

import time

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from pledgecast.llm import pii, pii_candidates, spans
from pledgecast.llm.pii_examples import generate_synthetic_examples
from pledgecast.sources.tables import create_small_dataframe
from tests.llm import brute_force

FRAGMENTS = [
    *"a_@.+-() é",
    "@b.c",
    "0",
    "25",
    "256",
    "1.1.",
    "4111",
    "1111 1111",
    "+1202",
]


def corpus(spark, texts):
    return create_small_dataframe(spark, "doc_id int, text string", enumerate(texts))


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(FRAGMENTS), min_size=5, max_size=30).map(
        "".join
    )
)
def test_linear_scan_matches_reference_regexes(text):
    assert sorted(pii_candidates.find_strict_spans(text)) == sorted(
        brute_force.pii_spans(text)
    )


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", " ", "+", ":"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = f"+1{unit * 200_000} @b.c"
    start = time.process_time()
    pii_candidates.find_strict_spans(text)
    list(pii_candidates.find_candidate_spans(text))
    assert time.process_time() - start < 10


def test_synthetic_example_length_is_bounded_for_long_words(spark):
    examples = generate_synthetic_examples(
        corpus(spark, ["a" * 1_000_000]), n_examples=40
    )
    assert examples.agg(F.max(F.length("text"))).first()[0] < 400


def test_fit_rejects_examples_without_candidate_spans(spark):
    examples = create_small_dataframe(
        spark, f"text string, spans {spans.SPANS_SCHEMA}", [("a", []), (None, None)]
    )
    with pytest.raises(ValueError, match="too few examples"):
        pii.fit_pii_model(examples)
