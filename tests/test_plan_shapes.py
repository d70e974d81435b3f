"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from pledgecast.operators.cleaning import TIME_FIELDS
from pledgecast.plans import (
    cleaning,
    exports,
    features,
    models,
    profiles,
    scores,
    terms,
    words,
)
from tests.support.frames import get_query_plan


def name_of(value):
    return getattr(value, "__name__", "")


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (exports.scan_csv, 0),
        (cleaning.clean_loaded_campaigns, 0),
        (cleaning.clean_scrubbed_campaigns, 0),
        (terms.remove_stop_words, 0),
        (terms.tfidf, 0),
        (features.assemble_features, 0),
        (models.train_test_split, 0),
        (words.word_count, 1),
        (terms.hapax_terms, 1),
        (terms.term_success_rates, 1),
        (terms.top_terms_per_document, 1),
        (scores.weighted_f1, 1),
        (scores.threshold_sweep, 2),
    ],
    ids=name_of,
)
def test_plan_has_expected_shuffles_and_no_slow_operators(
    spark, tiny_dir, query, shuffles
):
    plan = get_query_plan(query(spark, tiny_dir))
    assert len(re.findall("Arguments: (?:hash|range)partitioning", plan)) == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(extract_operators(plan))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiles.preparation_hours_counts, set(TIME_FIELDS)),
        (profiles.describe_numeric, {"goal", "backers_count", "final_status"}),
        (profiles.country_currency_pairs, {"country", "currency"}),
        (cleaning.cleaning_funnel, {"goal", *TIME_FIELDS, "final_status"}),
        (terms.remove_hapax, {"row_id", "text"}),
        (words.word_count, {"line"}),
    ],
    ids=name_of,
)
def test_unused_columns_are_pruned(spark, tiny_dir, query, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", get_query_plan(query(spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_filters_are_pushed_down(spark, tiny_dir):
    assert "IsNull(country)" in get_query_plan(
        profiles.currency_where_country_missing(spark, tiny_dir)
    )
    assert "In(final_status, [0,1])" in get_query_plan(
        scores.confusion_matrix(spark, tiny_dir)
    )


def test_cleaning_parses_each_line_and_number_once(spark, tiny_dir):
    plan = get_query_plan(cleaning.clean_scrubbed_campaigns(spark, tiny_dir))
    assert plan.count("from_csv(") == 1
    assert plan.count("substring_index(") == 5


@pytest.mark.parametrize(
    "query",
    [words.preview_files, words.top_words_per_file, profiles.column_top_values],
    ids=name_of,
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, tiny_dir))
    )
