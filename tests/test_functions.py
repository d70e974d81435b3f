"""Test column functions on hand-picked values."""

from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from pledgecast.functions import codes, metrics, text, times
from pledgecast.functions.csv_lines import scrub_quote_runs
from pledgecast.functions.numbers import lenient_integer
from tests.support.frames import evaluate_column_function, settings


def assert_maps(spark, function, schema, cases):
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, schema, arguments)))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_integer_truncates_decimals_and_nulls_invalid_input(spark, ansi):
    cases = {
        **{
            "12.9": 12,
            "-3.7": -3,
            "+7": 7,
            "007": 7,
            "7.": 7,
            " 8\t": 8,
            "1500.0": 1500,
        },
        **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
        **dict.fromkeys([".", ".5", "-.5", "0.99999999999999999999"], 0),
        **dict.fromkeys(
            [None, "", "1e3", "2,500", "3000000000", "1.x", "５", "- 1", "\xa01"]
        ),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, lenient_integer, "text string", cases)


def test_split_words_keeps_leading_and_inner_empty_strings(spark):
    cases = {
        "": [""],
        "  ": [],
        " a  b  ": ["", "a", "", "b"],
        "a\tb\t": ["a\tb\t"],
        None: [],
    }
    assert_maps(spark, text.split_words, "line string", cases)


def test_tokenize_extracts_runs_of_ascii_word_characters(spark):
    cases = {
        " Café don't A_b 3D-x": ["caf", "don", "t", "a_b", "3d", "x"],
        "灯 — !": [],
        None: [],
    }
    assert_maps(spark, text.tokenize, "text string", cases)


def test_tokenize_accepts_custom_pattern(spark):
    tokenize = partial(text.tokenize, pattern=r"\p{L}+")
    assert_maps(spark, tokenize, "text string", {"Café 3D": ["café", "d"]})


def test_mentions_any_matches_whole_tokens_only(spark):
    cases = {"The": True, "éof!": True, "theory of_it bathe": False, None: False}
    assert_maps(
        spark, partial(text.mentions_any, terms=["the", "of"]), "text string", cases
    )


def test_run_ends_returns_end_position_of_each_run(spark):
    rows = [([],), (["a"],), (list("aabccc"),)]
    assert evaluate_column_function(
        spark, text.run_ends, "items array<string>", rows
    ) == [[], [1], [2, 3, 6]]


def test_drop_positions_preserves_order_and_duplicates(spark):
    rows = [
        (list("abab"), positions) for positions in ([], [0], [1, 2], [3], [0, 1, 2, 3])
    ]
    results = evaluate_column_function(
        spark, text.drop_positions, "items array<string>, cuts array<int>", rows
    )
    assert ["".join(items) for items in results] == ["abab", "bab", "ab", "aba", ""]


def test_epoch_to_string_formats_in_utc(spark):
    cases = {
        times.MIN_EPOCH_SECONDS: "1900-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        times.MAX_EPOCH_SECONDS: "9999-12-31 23:59:59",
        None: None,
    }
    assert_maps(spark, times.epoch_to_string, "seconds bigint", cases)


def test_days_between_counts_calendar_days(spark):
    cases = {
        (864000, 863999): 1,
        (864010, 900000): 0,
        (0, -1): 1,
        (-1, -86400): 0,
        (-1, 0): -1,
    }
    assert_maps(spark, times.days_between, "end bigint, start bigint", cases)


def test_elapsed_hours_matches_decimal_half_up_rounding(spark):
    max_duration = times.MAX_EPOCH_SECONDS - times.MIN_EPOCH_SECONDS
    cases = {
        (seconds, 0): float(
            (Decimal(seconds) / 3600).quantize(Decimal("0.001"), ROUND_HALF_UP)
        )
        for seconds in [*range(-4000, 4000), *range(max_duration - 100, max_duration)]
    }
    assert_maps(spark, times.elapsed_hours, "end bigint, start bigint", cases)


def test_null_country_falls_back_to_raw_currency(spark):
    cases = {
        (None, "EURO"): "EURO",
        ("", "GB"): "",
        ("False", None): "False",
        (None, None): None,
    }
    assert_maps(spark, codes.repair_country, "country string, currency string", cases)


def test_validate_currency_requires_three_code_points(spark):
    cases = {"US ": "US ", "🚀🚀🚀": "🚀🚀🚀", "🚀a": None, "EURO": None, None: None}
    assert_maps(spark, codes.validate_currency, "currency string", cases)


def test_scrubs_only_consecutive_quotes(spark):
    cases = {'"a"': '"a"', '"""a"",""': " a , ", '\\""': "\\ ", "““": "““", "": ""}
    assert_maps(spark, scrub_quote_runs, "line string", cases)


def test_probability_at_threshold_predicts_negative_class(spark):
    assert_maps(spark, metrics.predict, "p double", {0.3: 0, 0.1 + 0.2: 1, None: None})


def test_f1_is_weighted_by_class_size(spark):
    cases = {
        (3, 2, 1, 2): pytest.approx(0.630952),
        (4, 0, 0, 0): 1.0,
        (0, 0, 0, 0): None,
    }
    assert_maps(spark, metrics.weighted_f1, "tn int, fp int, fn int, tp int", cases)


def test_log_loss_is_finite_for_extreme_margins(spark):
    cases = {(1, -5000.0): 5000.0, (0, -5000.0): 0.0, (0, 0.0): pytest.approx(0.693147)}
    assert_maps(spark, metrics.log_loss, "label int, margin double", cases)
