"""Credential detection in text, using known formats and randomness tests.

Long tokens are scored with ``randomness_p_value``. Real keys have uniformly distributed p-values,
while those of identifiers and paths concentrate near 0, increasingly so with length. For each
encoding and length stratum, the uniform component of the corpus's p-value histogram therefore
estimates the number of keys (Storey, 2002), and the threshold is set as low as the target false
discovery rate allows.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgecast.llm.randomness import infer_encoding, randomness_p_value
from pledgecast.llm.spans import SPAN_FIELDS, SPANS_SCHEMA, Span, as_span, sort_spans
from pledgecast.llm.texts import map_texts
from pledgecast.workspace import materialize

# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
KNOWN_FORMATS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
RANDOM = "random"
KINDS = (*KNOWN_FORMATS, RANDOM)

_MIN_ASSIGNED_CHARS = 6
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_TOKEN_PART = re.compile(r"[A-Za-z0-9]{16,}")
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_N_BINS = 100
_FIRST_UNIFORM_BIN = 25
_FINDINGS_SCHEMA = (
    f"known {SPANS_SCHEMA}, "
    f"tested array<struct<{SPAN_FIELDS}, stratum: string, p_value: double, digest: bigint>>"
)


def find_secrets(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return each row's ``key``, its ``known`` format matches, and all detected ``spans``.

    ``spans`` combines the known matches with spans of kind ``random``, which may overlap them. Both
    arrays are sorted by position and can be passed to ``spans.redact``. Null and empty texts have
    no spans. Thresholds are computed from distinct tokens, so duplicate rows do not affect them and
    get identical results. Other columns are ignored, and empty input produces empty output.
    """
    findings = map_texts(F.col(text), _scan_text, _FINDINGS_SCHEMA)
    scanned = materialize(
        documents.select(F.col(key).alias("id"), findings.alias("found"))
    )
    thresholds = _compute_bin_thresholds(
        scanned.select(F.inline("found.tested")), false_discovery_rate
    )
    accepted = F.filter(
        "found.tested", lambda t: _p_value_bin(t["p_value"]) >= thresholds[t["stratum"]]
    )
    return scanned.select(
        F.col("id").alias(key),
        sort_spans(F.col("found.known"), KINDS).alias("known"),
        sort_spans(
            F.concat("found.known", F.transform(accepted, as_span)), KINDS
        ).alias("spans"),
    )


def find_known_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern in ``KNOWN_FORMATS``.

    Assigned values shorter than six characters are dropped and are not rescanned as names.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern in KNOWN_FORMATS.items()
        for match in pattern.finditer(text)
        if all(len(value) >= _MIN_ASSIGNED_CHARS for value in match.groups())
    ]


def lowest_accepted_bin(
    histogram: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return a stratum's lowest p-value threshold, in hundredths, within ``false_discovery_rate``.

    The first bin is never accepted. The estimated count of random tokens is increased by one plus
    its standard error, so that sampling noise does not reject the few keys in a small stratum.
    """
    n_uniform = sum(
        count for p_bin, count in histogram.items() if p_bin >= _FIRST_UNIFORM_BIN
    )
    std_error = math.sqrt(n_uniform * _FIRST_UNIFORM_BIN / _N_BINS)
    random_per_bin = (n_uniform + 1 + std_error) / (_N_BINS - _FIRST_UNIFORM_BIN)
    lowest_bin, n_accepted = _N_BINS, 0
    for p_bin in range(_N_BINS - 1, 0, -1):
        n_accepted += histogram.get(p_bin, 0)
        if (
            random_per_bin * (_N_BINS - p_bin)
            >= (1 - false_discovery_rate) * n_accepted
        ):
            lowest_bin = p_bin
    return lowest_bin


def _compute_bin_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> Column:
    """Build a map column from stratum to threshold bin.

    The collected histogram has at most 100 rows per encoding and power-of-two length range.
    """
    bin_counts = candidates.groupBy("stratum", _p_value_bin(F.col("p_value"))).agg(
        F.count_distinct("digest")
    )
    histograms = defaultdict(dict)
    for stratum, p_bin, count in bin_counts.collect():
        histograms[stratum][p_bin] = count
    bins = [
        lowest_accepted_bin(counts, false_discovery_rate)
        for counts in histograms.values()
    ]
    strata = F.lit(list(histograms)).cast("array<string>")
    return F.map_from_arrays(strata, F.lit(bins).cast("array<int>"))


def _p_value_bin(p_value: Column) -> Column:
    return F.least(F.floor(p_value * _N_BINS), F.lit(_N_BINS - 1))


def _scan_text(text: str) -> tuple[list[Span], list[tuple]]:
    return find_known_spans(text), list(_test_tokens(text))


def _test_tokens(text: str) -> Iterator[tuple]:
    """Test each token and its long alphanumeric parts, as a key may follow a prefix or a path."""
    for match in _TOKEN.finditer(text):
        part_spans = (part.span() for part in _TOKEN_PART.finditer(text, *match.span()))
        for start, end in sorted({match.span(), *part_spans}):
            token = text[start:end]
            if not _WORD_OR_NUMBER.fullmatch(token) and (
                encoding := infer_encoding(token)
            ):
                stratum = f"{encoding}/{len(token).bit_length()}"
                digest = xxh64_intdigest(token.encode()) >> 1
                yield RANDOM, start, end, stratum, randomness_p_value(
                    token, encoding
                ), digest
