"""DuckDB reference queries for campaign cleaning."""

from pledgecast.plans.exports_sql import PARSED_SCRUBBED_LINES, PARTNER_LINES_BY_HEADER
from pledgecast.plans.text_sql import lower, parse_integer_sql


def _timestamp_sql(column: str) -> str:
    seconds = parse_integer_sql(column, "BIGINT")
    return f"""
        CASE WHEN {seconds} BETWEEN epoch(DATE '1900-01-01') AND epoch(DATE '10000-01-01') - 1
        THEN make_timestamp({seconds} * 1000000) END"""


def build_validation_sql(raw_table: str) -> str:
    """Build a query that adds the derived columns and a rejection ``reason`` to ``raw_table``."""
    return f"""
        SELECT *,
            coalesce(country, currency) AS country2,
            CASE WHEN length(currency) = 3 THEN currency END AS currency2,
            strftime(ends, '%Y-%m-%d %H:%M:%S') AS deadline2,
            strftime(launched, '%Y-%m-%d %H:%M:%S') AS launched_at2,
            strftime(created, '%Y-%m-%d %H:%M:%S') AS created_at2,
            (ends::DATE - launched::DATE)::INTEGER AS days_campaign,
            date_sub('second', created, launched) AS seconds,
            (sign(seconds) * ((abs(seconds) * 10 + 18) // 36))::DOUBLE / 1000 AS hours_prepa,
            CASE
                WHEN ends IS NULL OR launched IS NULL OR created IS NULL THEN 'bad_time'
                WHEN days_campaign < 0 OR hours_prepa < 0 THEN 'negative_duration'
                WHEN amount IS NULL OR amount < 1 THEN 'bad_goal'
                WHEN status IS NULL OR status NOT IN (0, 1) THEN 'bad_status'
            END AS reason
        FROM (
            SELECT *,
                {parse_integer_sql("goal")} AS amount,
                {parse_integer_sql("backers_count")} AS backers,
                {parse_integer_sql("final_status")} AS status,
                {_timestamp_sql("deadline")} AS ends,
                {_timestamp_sql("launched_at")} AS launched,
                {_timestamp_sql("created_at")} AS created
            FROM {raw_table}
        )
    """


def build_cleaning_sql(raw_table: str, *passthrough_cols: str) -> str:
    """Build a query that produces the feature table from ``raw_table``."""
    return f"""
        SELECT *, concat_ws(' ', name, description, keywords) AS text
        FROM (
            SELECT {", ".join([*passthrough_cols, "project_id"])},
                {lower("name")} AS name,
                {lower("description")} AS description,
                amount AS goal,
                {lower("keywords")} AS keywords,
                status AS final_status,
                country2, currency2,
                deadline2, launched_at2, days_campaign, created_at2, hours_prepa
            FROM ({build_validation_sql(raw_table)})
            WHERE reason IS NULL
        )
    """


VALIDATED_RECORDS = build_validation_sql("raw_campaigns")

TYPED_NUMBERS = f"""
    SELECT record_id, amount AS goal, backers AS backers_count, status AS final_status,
        (
            list_count([raw.goal, raw.backers_count, raw.final_status])
            - list_count([amount, backers, status])
        )::INTEGER AS n_lost
    FROM ({VALIDATED_RECORDS}) AS raw
"""

REPAIRED_CODES = f"""
    SELECT record_id, country2, currency2,
        country IS NULL AND country2 IS NOT NULL AS country_filled,
        currency IS NOT NULL AND currency2 IS NULL AS currency_voided
    FROM ({VALIDATED_RECORDS})
"""

DURATIONS = f"""
    SELECT record_id, deadline2, launched_at2, created_at2, days_campaign, hours_prepa
    FROM ({VALIDATED_RECORDS})
"""

FILLED_NUMBERS = """
    SELECT * REPLACE (
        coalesce(goal, -1) AS goal,
        coalesce(days_campaign, -1) AS days_campaign,
        CASE WHEN NOT isnan(hours_prepa) THEN hours_prepa ELSE -1 END AS hours_prepa
    )
    FROM live_campaigns
"""

CLEANED_RECORDS = build_cleaning_sql("raw_campaigns", "record_id", "exported_at")

CLEANED_SCRUBBED_LINES = build_cleaning_sql(
    f"({PARSED_SCRUBBED_LINES})", "file_id", "line_no"
)

CLEANED_PARTNER_LINES = f"""
    SELECT * EXCLUDE (extra_fields), extra_fields
    FROM ({build_cleaning_sql(f"({PARTNER_LINES_BY_HEADER})", "file_id", "line_no", "extra_fields")})
"""

FUNNEL = f"""
    WITH records AS (
        SELECT CASE
            WHEN reason IN ('bad_time', 'negative_duration') THEN 1
            WHEN reason = 'bad_goal' THEN 2
            WHEN reason = 'bad_status' THEN 3
            ELSE 4
        END AS fails_at
        FROM ({VALIDATED_RECORDS})
    )
    SELECT stage_no, stage, count(fails_at) AS n_in,
        count(*) FILTER (fails_at > stage_no) AS n_kept,
        count(*) FILTER (fails_at = stage_no) AS n_dropped
    FROM (VALUES (1, 'durations'), (2, 'goal'), (3, 'status')) AS stages(stage_no, stage)
    LEFT JOIN records ON fails_at >= stage_no
    GROUP BY stage_no, stage
"""

REJECTED_RECORDS = f"""
    SELECT record_id, project_id, reason, goal, deadline, created_at, launched_at, final_status
    FROM ({VALIDATED_RECORDS})
    WHERE reason IS NOT NULL
"""
