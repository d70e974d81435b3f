"""Test benchmark decontamination against a brute-force search."""

import random

import pytest
from hypothesis import given, settings, strategies

from pledgecast.llm import decontamination, wu_manber
from pledgecast.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.support.compare import assert_same_rows

# The two long words differ only in the middle, so their hashes collide.
WORDS = ["a ", "A,", "b\n", "é_", "1", "xxxxxxxxx1xxxxxxxxx ", "xxxxxxxxx2xxxxxxxxx "]
TEXTS = strategies.lists(strategies.sampled_from(WORDS), max_size=30).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(TEXTS, max_size=4),
    strategies.lists(TEXTS),
    strategies.integers(1, 13),
)
def test_wu_manber_search_matches_brute_force(items, texts, window):
    texts = [*texts, " ".join([*texts, *items] * 3)]
    matcher = wu_manber.Matcher([item.encode() for item in items], window)
    actual = matcher.search([text.encode() for text in texts])
    assert [
        (n, hits.tolist(), sorted(map(str, item_ids))) for n, hits, item_ids in actual
    ] == [
        brute_force.contamination(text, list(enumerate(items)), window)
        for text in texts
    ]


@pytest.mark.usefixtures("as_if_large")
def test_oversized_benchmark_is_searched_in_shards(spark):
    rng = random.Random(0)
    items = [(key, " ".join(rng.choices("abc", k=5))) for key in (None, 1, 20, 3)]
    texts = [None, *(" ".join(rng.choices("abc", k=25)) for _ in range(40))] * 2
    marked_df = decontamination.mark_contamination(
        create_small_dataframe(spark, "text string", zip(texts)),
        create_small_dataframe(spark, "item_id int, text string", items),
        window=4,
    )
    assert_same_rows(
        marked_df.drop("contaminated").collect(),
        [(text, *brute_force.contamination(text, items, 4)) for text in texts],
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = ["exam " + "word " * 19, "exam " + "word " * 20, "", None]
    cleaned_df = decontamination.drop_contaminated(
        create_small_dataframe(spark, "text string", zip(texts)),
        create_small_dataframe(spark, "item_id int, text string", [(1, "Exam")]),
    )
    assert_same_rows(cleaned_df.collect(), zip(texts[1:]))
