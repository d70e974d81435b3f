"""Extract PII candidates as rows and compute their format and context features."""

from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgecast.llm.pii_candidates import (
    KINDS,
    find_candidate_spans,
    is_ip_address,
    passes_luhn,
)
from pledgecast.llm.spans import SPAN_FIELDS

CANDIDATES_SCHEMA = (
    f"array<struct<{SPAN_FIELDS}, value: string, before: string, after: string, "
    "passes_luhn: boolean, is_address: boolean>>"
)

# Context keywords that typically precede PII or non-PII values.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "tarjeta",
        "karte",
    ),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "telefon", "whatsapp"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "ticket",
        "item",
        "sku",
        "isbn",
        "id",
        "ref",
    ),
    *(
        "version",
        "release",
        "build",
        "section",
        "chapter",
        "page",
        "total",
        "price",
        "timestamp",
    ),
)

_CONTEXT_CHARS = 32

# Each pattern is a binary feature, matched against the candidate or its left or right context.
_FORMATS = (
    r"\A\(?\+[1-9]",
    r"\A\(?0",
    r"\A[3-6]",
    r"\A[^()]*(\([^()]+\)[^()]+)?\z",
    r"\A\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})\z",
    r"(\A|\D)\d{3}\)?[ .-]\d{3}[ .-]\d{4}\z",
    r"\A(\d{4}([./-])\d\d\2\d\d|\d\d([./-])\d\d\3\d{4})(?!\d)",
    r"(?i)(\.|dot\W+)[a-z]{2,}\z",
    r" @|@ ",
)
_LEFT_CONTEXTS = (
    r"[\p{L}\d_]\z",
    r"\d[./-]\z",
    r"\d\)? \z",
    r"\p{L}[./=_-]\z",
    r"[$€£#]\z",
)
_RIGHT_CONTEXTS = (
    r"\A[\p{L}\d_]",
    r"\A[.,:/-]\d",
    r"\A\)? \(?\d",
    r"\A \d+\.\d",
    r"\A \d{9}",
)


def extract_candidates(text: str) -> Iterator[tuple]:
    """Yield each candidate's span, value, context and validity flags (``CANDIDATES_SCHEMA``)."""
    for kind, start, end in find_candidate_spans(text):
        value = text[start:end]
        left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
        right_context = text[end : end + _CONTEXT_CHARS]
        yield kind, start, end, value, left_context, right_context, passes_luhn(
            value
        ), is_ip_address(value)


def feature_vector() -> Column:
    """Build the feature vector column from the fields of ``CANDIDATES_SCHEMA``."""
    value = F.col("value")
    left_context = F.col("before")
    right_context = F.col("after")
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"\d+"), 0), lambda g: F.length(g)
    )
    features = [
        *(F.col("kind") == kind for kind in KINDS),
        F.col("passes_luhn"),
        F.col("is_address"),
        F.length(value),
        F.size(group_lengths),
        F.array_min(group_lengths),
        F.array_max(group_lengths),
        F.get(group_lengths, 0),
        F.try_element_at(group_lengths, F.lit(-1)),
        *(
            F.regexp_count(value, F.lit(s))
            for s in (r"\d", " ", "-", r"\.", "/", ":", r".\+")
        ),
        *map(value.rlike, _FORMATS),
        *map(left_context.rlike, _LEFT_CONTEXTS),
        *map(right_context.rlike, _RIGHT_CONTEXTS),
        *(
            _follows_keyword(left_context, keywords)
            for keywords in (*PII_KEYWORDS.values(), NON_PII_KEYWORDS)
        ),
    ]
    return array_to_vector(F.array(*(F.zeroifnull(f.cast("double")) for f in features)))


def _follows_keyword(left_context: Column, keywords: tuple[str, ...]) -> Column:
    return left_context.rlike(rf"(?i)\b({'|'.join(keywords)})\b\D{{0,16}}\z")
