"""Test the cleaning rules and upserts on synthetic records."""

import random

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import cleaning, upserts
from pledgecast.plans.cleaning import clean_salvaged_campaigns, compare_parsers
from pledgecast.plans.exports import scan_csv_permissive
from pledgecast.sources.exports import PARSERS
from pledgecast.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.frames import settings, table
from tests.support.odd_tables import make_raw_record

VALID_CASES = [
    ({}, {"goal": 1500, "days_campaign": 30, "hours_prepa": 1.0}),
    (
        {},
        {
            "text": "solar lamp bright and cheap solar-lamp",
            "deadline2": "1970-02-10 00:00:00",
        },
    ),
    ({"country": None, "currency": "GB"}, {"country2": "GB", "currency2": None}),
    ({"country": None, "currency": "EUR"}, {"country2": "EUR", "currency2": "EUR"}),
    ({"description": None}, {"text": "solar lamp solar-lamp"}),
    ({"name": None, "description": None, "keywords": None}, {"text": ""}),
    ({"goal": "12.9", "created_at": "862191"}, {"goal": 12, "hours_prepa": 0.503}),
    ({"created_at": "864001"}, {"hours_prepa": 0.0}),
    ({"deadline": "864010", "launched_at": "900000"}, {"days_campaign": 0}),
    ({"deadline": "864000", "launched_at": "863999"}, {"days_campaign": 1}),
]
REJECTED_CASES = [
    ({"launched_at": "soon", "goal": "0"}, "bad_time"),
    ({"deadline": "3456000000000"}, "bad_time"),
    ({"created_at": "864002"}, "negative_duration"),
    ({"deadline": "863999", "final_status": "2"}, "negative_duration"),
    ({"goal": "0.5"}, "bad_goal"),
    ({"goal": "1e3", "final_status": None}, "bad_goal"),
    ({"final_status": "2"}, "bad_status"),
    ({"final_status": None}, "bad_status"),
]


def make_raw_campaigns_df(spark, rows):
    return table(spark, "raw_campaigns", rows)


@pytest.fixture
def examples(spark):
    cases = [overrides for overrides, _ in VALID_CASES + REJECTED_CASES]
    return make_raw_campaigns_df(
        spark, [make_raw_record(i, **overrides) for i, overrides in enumerate(cases)]
    )


def test_clean_keeps_valid_records_and_derives_columns(examples):
    cleaned_rows = cleaning.clean(examples).orderBy("record_id").collect()
    assert [row.record_id for row in cleaned_rows] == list(range(len(VALID_CASES)))
    for row, (_, expected) in zip(cleaned_rows, VALID_CASES):
        assert {name: row[name] for name in expected} == expected


def test_rejection_reason_is_first_failed_rule(examples):
    rejected_rows = cleaning.rejected(examples).orderBy("record_id").collect()
    assert [row.reason for row in rejected_rows] == [
        reason for _, reason in REJECTED_CASES
    ]
    assert [row[:-1] for row in rejected_rows] == examples.collect()[len(VALID_CASES) :]


def test_every_record_is_either_valid_or_rejected(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_campaigns")
    valid_df, rejected_df = (
        transform(raw_df).select("record_id")
        for transform in (cleaning.clean, cleaning.rejected)
    )
    assert_same_rows(
        valid_df.union(rejected_df).collect(), raw_df.select("record_id").collect()
    )


def test_preserves_extra_columns_and_drops_target_leakage_columns(examples):
    extra_columns = {"note": F.lit("x"), "usd.pledged amount": F.lit(1)}
    columns = set(cleaning.clean(examples.withColumns(extra_columns)).columns)
    assert columns >= set(extra_columns) and columns.isdisjoint(
        cleaning.UNUSABLE_FIELDS
    )
    assert set(cleaning.rejected(examples.withColumns(extra_columns)).columns) >= set(
        extra_columns
    )


def test_cleaning_permissive_rows_matches_non_ansi_spark_sql(spark, sample_dir):
    columns = (
        "file_id",
        "line_no",
        "goal",
        "final_status",
        "days_campaign",
        "hours_prepa",
        "text",
    )
    with settings(
        spark, {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    ):
        derived_df = scan_csv_permissive(spark, sample_dir).selectExpr(
            "file_id",
            "line_no",
            "int(goal) AS goal",
            "int(final_status) AS status",
            "datediff(from_unixtime(deadline), from_unixtime(launched_at)) AS days",
            "round((launched_at - created_at) / 3600, 3) AS hours",
            "lower(concat_ws(' ', name, description, keywords))",
            "year(timestamp_seconds(bigint(deadline))) AS year",
        )
        valid_condition = "days >= 0 AND hours >= 0 AND goal > 0 AND status IN (0, 1) AND year <= 9999"
        expected = derived_df.filter(valid_condition).drop("year").collect()
    cleaned_df = clean_salvaged_campaigns(spark, sample_dir)
    assert_same_rows(cleaned_df.select(*columns).collect(), expected)


def test_compare_parsers_counts_parsed_and_cleaned_rows(spark, any_dir):
    lines_df = read_table(spark, any_dir, "campaign_csv_lines")
    expected = [
        (name, parse(lines_df).count(), cleaning.clean(parse(lines_df)).count())
        for name, parse in PARSERS.items()
    ]
    assert_same_rows(compare_parsers(spark, any_dir).collect(), expected)


def test_upsert_inserts_updates_and_deletes(spark, tmp_path):
    def upsert_and_read(*rows):
        upserts.upsert_campaigns(make_raw_campaigns_df(spark, rows), str(tmp_path))
        stored_df = upserts.read_campaigns(spark, str(tmp_path))
        return sorted((row.project_id, row.goal) for row in stored_df.collect())

    initial_rows = make_raw_record(1, 1, project_id="a", goal="1"), make_raw_record(
        2, 1, project_id="b", goal="2"
    )
    assert upsert_and_read(*initial_rows, make_raw_record(3, 1, project_id=None)) == [
        ("a", 1),
        ("b", 2),
    ]
    assert upsert_and_read(make_raw_record(4, 1, project_id="a", goal="4")) == [
        ("a", 4),
        ("b", 2),
    ]
    assert upsert_and_read(make_raw_record(5, 2, project_id="b", goal="junk")) == [
        ("a", 4)
    ]
    assert upsert_and_read(*initial_rows, make_raw_record(6, 0, project_id="b")) == [
        ("a", 4)
    ]
    assert upsert_and_read(make_raw_record(7, 3, project_id="b", goal="7")) == [
        ("a", 4),
        ("b", 7),
    ]


def test_upsert_is_independent_of_batching_and_order(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "raw_campaigns")
    rows = raw_df.collect()
    random.Random(0).shuffle(rows)
    for batch in (rows[:100], rows[300:], [], rows[100:300], rows[:100]):
        upserts.upsert_campaigns(make_raw_campaigns_df(spark, batch), str(tmp_path))

    rows.sort(key=lambda row: (row.exported_at, row.record_id))
    latest_by_project = {
        row.project_id: row for row in rows if row.project_id is not None
    }
    assert_same_rows(
        upserts.read_campaigns(spark, str(tmp_path)).collect(),
        cleaning.clean(
            make_raw_campaigns_df(spark, latest_by_project.values())
        ).collect(),
    )
