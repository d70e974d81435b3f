"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings, strategies
from pledgecast.llm.main_text import article_text

FRAGMENTS = (
    "<p> </p> <div> </div> <h1> </h2> <td> <li> <svg/> <a\thref=x> </a> <article> <form> <![ <!-- "
    "--> <? &# &#99999999999; < > </body> <script> <br/> <i\thidden> word, \n"
).split(" ")


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c&nbsp;&#x1F680; <a href=/>d</a> 1 < 2<li>e</article>"
    assert article_text(page) == "a&lt; bc 🚀 d 1 < 2\ne"


def test_decodes_zero_padded_and_invalid_character_references():
    page = f"<p>&#{'0' * 5000}65; &#{'0' * 20}; &#{'1' * 5000}; &#x{'0' * 5000}42;</p>"
    assert article_text(page) == "A \ufffd \ufffd B"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join))
def test_arbitrary_markup_produces_trimmed_blocks(page):
    text = article_text(page)
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )
