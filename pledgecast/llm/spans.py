"""Text spans: a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.frames import unique_column_name, join_lookup, with_hot_keys
from pledgecast.llm.texts import to_utf8_bytes
from pledgecast.operators.lookup import LookupTable

SPAN_FIELDS = "kind: string, start: int, end: int"
SPANS_SCHEMA = f"array<struct<{SPAN_FIELDS}>>"


class Span(NamedTuple):
    """The Python representation of a span, used inside tasks."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], rank, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def as_span(value: Column) -> Column:
    """Select only the span fields from a wider struct."""
    return F.struct(*(value[name].alias(name) for name in Span._fields))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[n] for n in Span._fields))
    )
    return F.array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, merging overlaps.

    Texts without spans are unchanged. In redacted texts, invalid UTF-8 is replaced with U+FFFD.
    """
    to_redact = F.when(F.size(spans) > 0, text.cast("binary"))
    return F.coalesce(F.udf(_redact, "string", useArrow=True)(to_redact, spans), text)


def redact_documents(
    documents: DataFrame, detector: Callable[[DataFrame], DataFrame], text: str = "text"
) -> DataFrame:
    """Redact spans found by ``detector``, such as ``find_secrets`` or ``find_pii`` with its model.

    ``detector`` maps rows of ``doc_id`` and ``text`` to ``doc_id`` and ``spans``. Results are
    joined back on a content hash, so documents need no key. Returns one row per input row,
    including duplicates. Null texts stay null, and other columns pass through.
    """
    digest = F.unhex(F.sha2(to_utf8_bytes(F.col(text)), 256))
    fields = list(Span._fields)
    findings = (
        detector(documents.select(digest.alias("doc_id"), F.col(text).alias("text")))
        .filter(F.size("spans") > 0)
        .groupBy("doc_id", *(F.col("spans")[name].alias(name) for name in fields))
        .count()
    )
    lookup = with_hot_keys(
        LookupTable.build(findings, "doc_id", "count"), documents, digest
    )
    temp_col = unique_column_name(documents)
    spans = F.arrays_zip(*(F.col(temp_col)[name].alias(name) for name in fields))
    joined = join_lookup(documents, digest, lookup, fields, temp_col)
    return joined.withColumn(text, redact(F.col(text), spans)).drop(temp_col)


def _redact(data: bytes | None, spans: Iterable | None) -> str | None:
    if data is None:
        return None
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for start, end, kind in sorted(
        (span["start"], span["end"], span["kind"]) for span in spans
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
