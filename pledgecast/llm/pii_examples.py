"""Generate synthetic training examples for the PII model from an unlabelled corpus.

Synthetic PII and hard negatives are inserted into corpus passages, so the ground truth is known.
If labelled texts are available, train on those instead of or in addition to these examples.
"""

import math
import re
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.frames import hash_sample
from pledgecast.llm.pii_candidates import CARD, EMAIL, IP, KINDS, PHONE, passes_luhn
from pledgecast.llm.pii_features import NON_PII_KEYWORDS, PII_KEYWORDS
from pledgecast.llm.spans import SPANS_SCHEMA, Span
from pledgecast.llm.texts import map_texts
from pledgecast.workspace import materialize

# Placeholders: # = digit, N = digit from 2 to 9, B = byte, W = word, H = hexadecimal group.
# These formats are PII unless a preceding keyword indicates otherwise.
_PII_TEMPLATES = {
    EMAIL: (
        *(
            "W@W.com",
            "W.W@W.org",
            "W.##@W#.W.com",
            "W_W+W@W.co.uk",
            "Wé.W@W.fr",
            "W@W-W.de",
        ),
        *(
            "W [at] W [dot] com",
            "W(at)W.net",
            "W.W {at} W dot org",
            "W[at]W[dot]W[dot]edu",
        ),
    ),
    IP: (
        "B.B.B.B",
        "B.B.B.B",
        "B.B.B.B",
        "H:H:H:H:H:H:H:H",
        "2001:db8::H:H",
        "fe80::H:H:H:H",
    ),
    CARD: (
        *(
            "4###############",
            "################",
            "4### #### #### ####",
            "5###-####-####-####",
        ),
        *("37## ###### #####", "34#############", "N### #### #### ####"),
    ),
    PHONE: (
        *(
            "+1 (###) ###-####",
            "+1-N##-###-####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
        ),
        *(
            "+N##########",
            "+N# ### #######",
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
        ),
        *("0# ## ## ## ##", "0## #### ####", "0###/#######"),
    ),
}

# These formats are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    PHONE: ("N#########", "0##########", "N##-####", "N## ### ####", "N## ### ###")
}

# Hard negatives: dates, times, amounts, versions, codes, number lists and non-email uses of @.
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:3#",
        "19##-20##",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "$N######",
        "N####.##",
        "#.########",
        "1#########",
        "N#######",
    ),
    *("#.################", "N#.###############", "0.##########", "0x################"),
    *(
        "1############",
        "978-#-###-#####-#",
        "978##########",
        "#.##.#.####",
        "v#.#.##.#",
    ),
    *("#.#.#.#.#.#", "N##.9##.8##.7##", "## ## ### # ####", "19## 20## 19## 20## 20##"),
    *(
        "#.# ##.# #.## ##.#",
        "W-########",
        "W/##########",
        "HH-H-H-H-HHH",
        "W @ N#",
        "W @W",
        "W@#x",
    ),
)

_PASSAGE_CHARS = 160
_POSSIBLE_PII_PATTERN = re.compile(r"[0-9@]")


def generate_synthetic_examples(
    documents_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    n_texts: int = 1000,
    n_examples: int = 6000,
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and ground-truth ``spans``.

    Passages come from at most ``n_texts`` sampled texts. An empty text is always included, so even
    an empty corpus produces a full set of examples.
    """
    keyed_df = documents_df.select(
        F.col(key_col).alias("id"), F.col(text_col).alias("text")
    )
    empty_text_df = documents_df.sparkSession.range(1).select(F.lit("").alias("text"))
    sample_df = hash_sample(keyed_df, "id", n_texts).select("text").dropna()
    texts_df = materialize(sample_df.union(empty_text_df).distinct())
    examples_per_text = math.ceil(n_examples / texts_df.count())
    examples = map_texts(
        F.col("text"),
        lambda source_text: _generate_examples(source_text, examples_per_text),
        f"array<struct<text: string, spans: {SPANS_SCHEMA}>>",
    )
    return texts_df.select(F.inline(examples))


def _generate_examples(
    source_text: str, n_examples: int
) -> list[tuple[str, list[Span]]]:
    rng = Random(source_text)
    return [_generate_example(source_text, rng) for _ in range(n_examples)]


def _generate_example(source_text: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert one value, or two adjacent values, into a passage and return it with its PII spans."""
    start = rng.randint(0, max(len(source_text) - _PASSAGE_CHARS, 0))
    passage = source_text[start : start + _PASSAGE_CHARS].split()
    words = [word for word in passage if not _POSSIBLE_PII_PATTERN.search(word)]
    insert_idx = rng.randint(0, len(words))
    text = "".join(f"{word} " for word in words[:insert_idx])
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        keyword, value, kind = _generate_insertion(rng)
        if keyword:
            text += rng.choice((keyword, keyword.title())) + rng.choice(
                (" ", ": ", " no. ", " is ")
            )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    return text + " ".join(words[insert_idx:]), spans


def _generate_insertion(rng: Random) -> tuple[str, str, str | None]:
    """Return a leading keyword (possibly empty), a value, and its PII kind or ``None``."""
    kind = rng.choice((*KINDS, PHONE, None, None, None))
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS)
    if kind is None:
        return (
            rng.choice(("", "", non_pii_keyword)),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            None,
        )
    template = rng.choice((*_PII_TEMPLATES[kind], *_AMBIGUOUS_TEMPLATES.get(kind, ())))
    value = _fill_template(template, rng)
    # Mistyped card numbers are still PII, so only some get a valid Luhn check digit.
    if kind == CARD and rng.random() < 0.7:
        value = next(
            value[:-1] + digit for digit in digits if passes_luhn(value[:-1] + digit)
        )
    pii_keyword = rng.choice(PII_KEYWORDS[kind])
    keyword = rng.choice(("", "", pii_keyword, pii_keyword, non_pii_keyword))
    is_unambiguous = kind == EMAIL or template[0] in "+(" or ":" in template
    is_pii = (
        keyword == pii_keyword
        or is_unambiguous
        or (not keyword and template in _PII_TEMPLATES[kind])
    )
    return keyword, value, kind if is_pii else None


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(1 << 16):04x}",
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
