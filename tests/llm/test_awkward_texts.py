"""Test the optimised scanners against reference implementations on adversarial text.

All keys and passwords in this file are synthetic.
"""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgecast.llm import queries, secret_scan
from pledgecast.llm.wu_manber import Matcher
from tests.llm import brute_force

thorough_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

WHITESPACE_CHARS = [*" \n\t\r\x0b\x0c\x1c\x85\xa0\u200b\u3000"]
EDGE_CASE_CHARS = [*"\0éİſßΣﬁ中🚀\u0301\u0663\u212a", "e\u0301"]


def text_strategy(*fragments, max_size=30):
    return st.lists(st.sampled_from(fragments), max_size=max_size).map("".join)


@thorough_settings
@given(
    text_strategy(
        *"token token= Token: apikey API_KEY= secret passwd".split(),
        *"AKIA AKIA0123456789 ab 0123456789ab".split(),
        *":= \"'-",
        *EDGE_CASE_CHARS,
    )
)
@example("token: token: abcdefgh")
def test_known_secret_spans_match_brute_force(text):
    actual = sorted(secret_scan.find_known_spans(text), key=lambda span: span.start)
    assert actual == brute_force.secret_spans(text)


@thorough_settings
@given(
    st.lists(text_strategy("a ", "A ", "b ", "b", "_", "é ", "\0", "\xa0"), max_size=4),
    st.lists(text_strategy("a ", "B ", "b", "é ", "-", max_size=9), max_size=4),
    st.integers(1, 6),
)
def test_benchmark_ngram_search_matches_brute_force(texts, items, window):
    matcher = Matcher([item.encode() for item in items], window)
    for text, (n_words, hits, item_ids) in zip(
        texts, matcher.search([t.encode() for t in texts])
    ):
        expected = brute_force.contamination(text, list(enumerate(items)), window)
        assert (n_words, hits.tolist(), sorted(map(str, item_ids))) == expected


@pytest.fixture(scope="module")
def encoders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return queries.load_corpus_encoder(), Tokenizer.from_file(path)


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    encoded = [ids.tolist() for _, block in encoder.encode([batch]) for ids in block]
    assert encoded == [
        [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts
    ]


@settings(thorough_settings, max_examples=12)
@given(data=st.data())
def test_per_word_encoding_matches_tokenizer(encoders, data):
    encoder, tokenizer = encoders
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    strategy = text_strategy(
        "the",
        "Word",
        "a",
        "12",
        *",.,.!'_<",
        *WHITESPACE_CHARS,
        *EDGE_CASE_CHARS,
        *special_tokens,
    )
    texts = data.draw(st.lists(strategy, min_size=100, max_size=100))
    assert_encoder_matches_tokenizer(encoder, tokenizer, texts)


def test_encoding_matches_tokenizer_for_all_latin_character_pairs(encoders):
    encoder, tokenizer = encoders
    characters = list(map(chr, range(0x21, 0x190)))
    texts = [" ".join(first + second for second in characters) for first in characters]
    assert_encoder_matches_tokenizer(encoder, tokenizer, texts)
