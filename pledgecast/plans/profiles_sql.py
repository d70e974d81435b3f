"""DuckDB SQL for profiling raw records and training campaigns."""

from pledgecast.plans.cleaning_sql import VALIDATED_RECORDS, CLEANED_RECORDS
from pledgecast.plans.text_sql import lower
from pledgecast.schemas import CAMPAIGN_FIELDS

# Maps each raw numeric field to its typed column.
_TYPED_COLUMNS = {
    "goal": "amount",
    "backers_count": "backers",
    "final_status": "status",
}
_VALID_DURATIONS = "days_campaign >= 0 AND hours_prepa >= 0"


def _top_values_sql(limit: int, *keys: str, where: str = "true") -> str:
    tiebreakers = ", ".join(f"{key} NULLS FIRST" for key in keys)
    return f"""
        SELECT {", ".join(keys)}, count(*) AS count,
            row_number() OVER (ORDER BY count(*) DESC, {tiebreakers})::INTEGER AS value_rank
        FROM ({VALIDATED_RECORDS})
        WHERE {where}
        GROUP BY {", ".join(keys)}
        QUALIFY value_rank <= {limit}
    """


TABLE_SHAPE = """
    SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE raw_campaigns))::INTEGER AS n_cols
    FROM raw_campaigns
"""

SCHEMA_PROFILE = f"WITH records AS ({VALIDATED_RECORDS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_no,
        '{"int" if name in _TYPED_COLUMNS else "string"}' AS data_type,
        count(*) AS n_rows, count({name}) AS n_filled, count({_TYPED_COLUMNS.get(name, name)}) AS n_typed
    FROM records
    """ for position, name in enumerate(CAMPAIGN_FIELDS, 1))

NUMBER_SUMMARY = f"WITH records AS ({VALIDATED_RECORDS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({typed_column}) AS n_values, avg({typed_column}) AS mean,
        stddev_samp({typed_column}) AS stddev, min({typed_column}) AS min_value, max({typed_column}) AS max_value
    FROM records
    """ for name, typed_column in _TYPED_COLUMNS.items())

COMMUNICATION_FLAGS = """
    SELECT disable_communication, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, disable_communication NULLS FIRST) AS value_rank
    FROM raw_campaigns
    GROUP BY disable_communication
"""

CURRENCIES_WITHOUT_COUNTRY = _top_values_sql(50, "currency", where="country IS NULL")

CODE_PAIRS = _top_values_sql(50, "country2", "currency2")

PREPARATION_HOURS = _top_values_sql(20, "hours_prepa", where=_VALID_DURATIONS)

CLASS_BALANCE = f"""
    SELECT status AS final_status, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
    FROM ({VALIDATED_RECORDS})
    WHERE {_VALID_DURATIONS} AND amount > 0
    GROUP BY status
"""

TOP_VALUES_PER_COLUMN = f"""
    SELECT column_name, value, count(*) AS count,
        row_number() OVER (
            PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST
        )::INTEGER AS value_rank
    FROM raw_campaigns
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CAMPAIGN_FIELDS)}))
    GROUP BY column_name, value
    QUALIFY value_rank <= 20
"""

# Exact distinct counts used to validate the cardinality estimates.
EXACT_COLUMN_CARDINALITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_filled, count(DISTINCT {name}) AS n_distinct
    FROM raw_campaigns
    """ for name in CAMPAIGN_FIELDS)

SUCCESS_BY_COUNTRY_MONTH = """
    SELECT country2, strftime(launched_at2::TIMESTAMP, '%Y-%m') AS launch_month,
        count(*) AS n_rows, count(*) FILTER (final_status = 1) AS n_funded,
        n_funded / n_rows AS success_rate,
        avg(days_campaign) AS mean_days, avg(hours_prepa) AS mean_hours
    FROM training_campaigns
    GROUP BY country2, launch_month
"""


def _preview_sql(stage: str, source_sql: str, limit: int, *columns: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, record_id, row_no, unnest({list(columns)}) AS column_name,
            unnest([{", ".join(f"{name}::VARCHAR" for name in columns)}]) AS value
        FROM (
            SELECT *, row_number() OVER (ORDER BY record_id)::INTEGER AS row_no
            FROM (SELECT DISTINCT * FROM ({source_sql}))
            QUALIFY row_no <= {limit}
        )
    """


_REPAIRED_RECORDS = f"""
    SELECT * REPLACE (
        {lower("name")} AS name, {lower("description")} AS description,
        {lower("keywords")} AS keywords, amount AS goal, status AS final_status
    )
    FROM ({VALIDATED_RECORDS})
"""
_REPAIRED_COLUMNS = (
    *(
        "project_id",
        "deadline",
        "created_at",
        "launched_at",
        "name",
        "description",
        "keywords",
    ),
    *("goal", "final_status", "country2", "currency2"),
)

CAMPAIGN_PREVIEWS = " UNION ALL ".join(
    [
        _preview_sql("raw", "FROM raw_campaigns", 20, *CAMPAIGN_FIELDS),
        _preview_sql("repaired", _REPAIRED_RECORDS, 50, *_REPAIRED_COLUMNS),
        _preview_sql(
            "cleaned", CLEANED_RECORDS, 5, "project_id", "days_campaign", "text"
        ),
    ]
)
