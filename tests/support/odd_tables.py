"""Small synthetic tables of edge cases. Many rows are intentionally malformed."""

import random
from datetime import datetime, timedelta

from pledgecast.schemas import CAMPAIGN_FIELDS

NAN, INFINITY = float("nan"), float("inf")

HEADER = ",".join(CAMPAIGN_FIELDS)
VALID_FIELDS = {
    "project_id": "p",
    "name": "Solar LAMP",
    "description": "Bright and cheap",
    "goal": "1500.0",
    "keywords": "solar-lamp",
    "disable_communication": None,
    "country": "US",
    "currency": "USD",
    "deadline": "3456000",
    "state_changed_at": "0",
    "created_at": "860400",
    "launched_at": "864000",
    "backers_count": "12",
    "final_status": "1",
}

_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-.",
        "+",
        "-0",
        "0",
        "1",
        "2",
        "0.5",
        ".5",
        "1.",
        "1.9",
        "-3.7",
        "+7",
    ),
    *(
        "007",
        " 1 ",
        "\t1\n",
        "\x0b1\x0c",
        "\x011",
        "\xa01",
        "1 1",
        "+ 1",
        "1e3",
        "2,500",
        "1.2.3",
    ),
    *(
        "1d",
        "0x1",
        "NaN",
        "５００",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ),
    *("0.99999999999999999999", "0" * 40 + "1", "9" * 40),
]
_TIMES = [
    *(
        "soon",
        "-1",
        "-86400",
        "-86401",
        "863999",
        "864001",
        "864002",
        "862191",
        "865809",
    ),
    *("864000000000", "-2208988800", "-2208988801", "253402300799", "253402300800"),
    *("9223372036854775807", "-9223372036854775808"),
]
_CODES = [
    None,
    "",
    "US",
    "us",
    "US ",
    "EUR",
    "EURO",
    "False",
    "€€€",
    "🚀🚀🚀",
    "～",
    "\U00010000",
]
_TEXTS = [
    *(
        "",
        " ",
        "   ",
        "a",
        " a  b  ",
        "a\tb",
        "a\xa0b ",
        "The the THE the,",
        "Café don't A_b 3D-x",
    ),
    *("İSTANBUL ΟΔΟΣ Σ STRAẞE \u212a", "灯森 — 🚀", "\ufeffmark", "e\u0301 é"),
    *("a\u2028b\x85", "x" * 5000),
    *(
        "～ \U00010000",
        "once twice twice",
        "the of and",
        " ".join(map(str, range(3000))),
    ),
]
_CSV_FIELDS = [
    *(
        "",
        '""',
        "false",
        '"false"',
        "False",
        " false",
        " a ",
        '" a "',
        '"a,b"',
        'a"b',
        ' "a,b"',
    ),
    *(
        r'"a\"b"',
        r'"a\\"',
        r'"a\b"',
        r'"\\\""',
        "a\\",
        r'"a\"',
        '"a""b"',
        '"""a"", b"',
        '""""',
    ),
    *(
        '"a"b',
        '"a" ',
        '"a',
        '"',
        "#a",
        "\t",
        "'a,b'",
        "İΣ 🚀",
        '"' + "long, " * 20_000 + '"',
    ),
]


def build():
    """Return the rows of every table, keyed by table name."""
    return {
        "text_lines": _text_lines(),
        "campaign_csv_lines": _add_line_numbers(_csv_lines()),
        "partner_csv_lines": _partner_lines(),
        "raw_campaigns": _raw_campaigns(),
        "training_campaigns": _training_campaigns(),
        "live_campaigns": _live_campaigns(),
        "score_log": _score_log(),
        "stop_words": _stop_words(),
        "documents": list(enumerate([None, *_TEXTS, *_TEXTS[::3]])),
    }


def make_raw_record(record_id, day_offset=0, **overrides):
    """Build a raw record from valid defaults and the given field overrides."""
    exported_at = datetime(2022, 4, 1, 23, 30) + timedelta(days=day_offset)
    return (record_id, exported_at, *{**VALID_FIELDS, **overrides}.values())


def make_csv_line(**overrides):
    """Build an export line from valid defaults and overrides, without quoting or escaping."""
    fields = {**VALID_FIELDS, **overrides}.values()
    return ",".join("false" if field is None else field for field in fields)


def _add_line_numbers(lines):
    return [(i % 3, 7 * i + 2, line) for i, line in enumerate(lines)]


def _text_lines():
    blank_file_rows = [(9, 4, "  "), (9, 1, " ")]
    return _add_line_numbers([*_TEXTS, *_TEXTS[:9]]) + blank_file_rows


def _csv_lines():
    lines = [
        HEADER,
        HEADER,
        "project_id",
        " " + HEADER,
        "",
        "  ",
        "\t",
        ",",
        "p,a",
        "#p,a",
    ]
    lines += [
        make_csv_line(),
        make_csv_line(),
        make_csv_line() + ",",
        make_csv_line() + ',"open',
        "," * 30_000,
    ]
    for name in ("project_id", "description", "final_status"):
        lines += [make_csv_line(**{name: field}) for field in _CSV_FIELDS]
    return lines


def _partner_lines():
    """Build files with varied headers: standard, reversed with colliding extras, and no status."""
    extra_columns = ("Town", "text", "LINE", "_kind", "file_id", "country_")
    reversed_line = ",".join(reversed(make_csv_line().split(",")))
    reversed_header = ",".join(
        f'"{name.upper()}"' for name in reversed(CAMPAIGN_FIELDS)
    )
    files = [
        _csv_lines(),
        [
            ",".join(
                [*extra_columns, reversed_header.replace("DESCRIPTION", "Desc"), "last"]
            ),
            *(
                f"project_id,{field},l,k,f,,{reversed_line},{field},surplus"
                for field in _CSV_FIELDS
            ),
            f",,,,,,{reversed_line}",
            "short",
        ],
        [HEADER.removesuffix(",final_status"), make_csv_line()],
        ["other"],
    ]
    return [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 1)
    ]


def _raw_campaigns():
    values_by_field = {
        **dict.fromkeys(("goal", "backers_count", "final_status"), _NUMBERS),
        **dict.fromkeys(("deadline", "created_at", "launched_at"), _TIMES + _NUMBERS),
        **dict.fromkeys(
            ("name", "description", "keywords"), [None, "Two\nLines", *_TEXTS]
        ),
        **dict.fromkeys(("project_id", "disable_communication"), _CODES),
    }
    cases = [
        {name: value} for name, values in values_by_field.items() for value in values
    ]
    cases += [
        {"country": country, "currency": currency}
        for country in _CODES
        for currency in _CODES
    ]
    cases += [
        dict.fromkeys(("name", "description", "keywords")),
        dict.fromkeys(VALID_FIELDS),
    ]
    cases += [{"deadline": "-1", "launched_at": ts, "created_at": ts} for ts in _TIMES]
    records = [
        make_raw_record(i, i % 4, **{"project_id": f"p{i % 97}", **overrides})
        for i, overrides in enumerate(cases)
    ]
    return records + records[::11]


def _training_campaigns():
    rng = random.Random(1)
    words = ["the", "of", "game", "Film", "music", "help", "new", "rare", "İt"]
    rows = []
    for i in range(600):
        text = " ".join(
            rng.choices(words, [9, 6, 4, 4, 3, 2, 2, 0.2, 1], k=rng.randrange(9))
        )
        status = int(rng.random() < 0.2 + 0.5 * ("game" in text))
        text = _TEXTS[i] if i < len(_TEXTS) else text
        launched_at = f"{2015 + i % 7}-{1 + i % 12:02}-01 00:00:00"
        goal = rng.choice([1, 500, 9000, 2**31 - 1])
        hours = round(rng.expovariate(0.01), 3)
        country = rng.choice(_CODES)
        currency = _CODES[i % 4]
        rows.append(
            (i - 5, None, text, goal, country, currency, launched_at, 30, hours, status)
        )
    return rows


def _live_campaigns():
    rng = random.Random(2)
    rows = [
        (
            i,
            rng.choice([None, "p"]),
            rng.choice([None, "GAME game the", "novel Novel film", "US", *_TEXTS]),
            rng.choice([None, 0, -2, 500]),
            rng.choice(["XX", "game", *_CODES]),
            rng.choice(["XXX", *_CODES]),
            None,
            rng.choice([None, 0, -2, 30]),
            rng.choice([None, NAN, INFINITY, -INFINITY, 0.0, -1.5, 20.0, 1e9]),
        )
        for i in range(120)
    ]
    return rows + rows[::7]


def _score_log():
    rng = random.Random(3)
    probabilities = [
        None,
        NAN,
        -1.0,
        1.5,
        -0.0,
        0.0,
        0.3,
        0.1 + 0.2,
        0.07,
        0.29,
        0.57,
        0.58,
        1.0,
    ]
    timestamps = [
        None,
        datetime(2022, 4, 1),
        datetime(2022, 4, 1, 23, 59, 59),
        datetime(2022, 4, 2),
    ]
    rows = [
        (
            i,
            i % 3,
            "p",
            rng.choice(timestamps),
            rng.choice(_CODES[:4]),
            rng.choice([rng.random(), rng.choice(probabilities)]),
            rng.choice([None, 2, 0, 0, 1, 1]),
        )
        for i in range(400)
    ]
    only_failed = (-1, 7, "p", None, None, 0.1, 0)
    only_funded = (-2, 8, "p", None, None, 1.0, 1)
    return [
        *rows,
        *rows[::9],
        only_failed,
        only_funded,
        (-3, 9, None, None, None, None, None),
    ]


def _stop_words():
    english = ["the", "THE", "the", "Of", "don't", " a", "once", "", None]
    return [*(("english", word) for word in english), ("French", "b"), (None, "game")]
