"""DuckDB SQL for category indices and feature vectors."""

from pledgecast.plans.cleaning_sql import FILLED_NUMBERS
from pledgecast.plans.terms_sql import corpus, build_vocabulary_sql
from pledgecast.plans.text_sql import tokenize_sql


def _category_code_sql(column: str) -> str:
    return f"""
        coalesce(
            (
                SELECT code
                FROM (
                    SELECT {column} AS value,
                        row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS code
                    FROM training_campaigns
                    WHERE {column} IS NOT NULL
                    GROUP BY {column}
                )
                WHERE value = campaigns.{column}
            ),
            (SELECT count(DISTINCT {column}) FROM training_campaigns)
        )::DOUBLE"""


_CODES = f"{_category_code_sql('country2')} AS country_indexed, {_category_code_sql('currency2')} AS currency_indexed"


def _features_sql(campaigns_sql: str) -> str:
    return f"""
        WITH {corpus()}, campaigns AS ({campaigns_sql})
        SELECT row_id, 'term:' || term AS feature, count(*) * idf AS value
        FROM (SELECT row_id, unnest({tokenize_sql("text")}) AS term FROM campaigns)
        JOIN {build_vocabulary_sql("df >= 55")} USING (term)
        GROUP BY row_id, term, idf
        UNION ALL
        SELECT row_id, feature, value
        FROM (SELECT row_id, days_campaign, hours_prepa, goal, {_CODES} FROM campaigns)
        UNPIVOT (
            value FOR feature
            IN (days_campaign, hours_prepa, goal, country_indexed, currency_indexed)
        )
    """


def _feature_values_sql(table: str) -> str:
    return f"""
        SELECT row_id, 'country2' AS kind, country2 AS value FROM {table}
        UNION ALL SELECT row_id, 'currency2', currency2 FROM {table}
        UNION ALL SELECT row_id, 'term', unnest({tokenize_sql("text")}) FROM {table}
    """


CATEGORY_CODES = (
    f"SELECT row_id, country2, currency2, {_CODES} FROM training_campaigns campaigns"
)

TRAINING_FEATURES = _features_sql("SELECT * FROM training_campaigns")

LIVE_FEATURES = _features_sql(f"SELECT DISTINCT * FROM ({FILLED_NUMBERS})")

UNSEEN_VALUES = f"""
    SELECT kind, value, count(DISTINCT row_id) AS n_campaigns
    FROM ({_feature_values_sql("live_campaigns")})
    ANTI JOIN ({_feature_values_sql("training_campaigns")}) USING (kind, value)
    WHERE value IS NOT NULL
    GROUP BY kind, value
"""

FEATURE_DRIFT = """
    WITH both_sides AS (
        SELECT *, false AS is_live FROM training_campaigns
        UNION ALL BY NAME SELECT DISTINCT *, true AS is_live FROM live_campaigns
    ),
    numbers AS (
        SELECT is_live, unnest(['goal', 'days_campaign', 'hours_prepa']) AS feature,
            unnest([goal, days_campaign, hours_prepa]) AS value
        FROM both_sides
    ),
    deciles AS (
        SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (
            SELECT feature, list(value ORDER BY value) AS ordered
            FROM numbers WHERE NOT is_live GROUP BY feature
        )
    ),
    buckets AS (
        SELECT is_live, feature,
            if(NOT isnan(value), len([c FOR c IN cuts IF c < value])::VARCHAR, NULL) AS bucket
        FROM numbers JOIN deciles USING (feature)
        UNION ALL
        SELECT is_live, unnest(['country2', 'currency2']), unnest([country2, currency2])
        FROM both_sides
    ),
    shares AS (
        SELECT *,
            (n_training + 0.5::DOUBLE) / sum(n_training + 0.5::DOUBLE) OVER per_feature AS t,
            (n_live + 0.5::DOUBLE) / sum(n_live + 0.5::DOUBLE) OVER per_feature AS l
        FROM (
            SELECT feature, bucket,
                count(*) FILTER (NOT is_live) AS n_training, count(*) FILTER (is_live) AS n_live
            FROM buckets GROUP BY ALL
        )
        WINDOW per_feature AS (PARTITION BY feature)
    )
    SELECT feature, bucket, n_training, n_live,
        sum((l - t) * ln(l / t)) OVER (PARTITION BY feature) AS psi
    FROM shares
    WHERE (SELECT count(DISTINCT is_live) FROM both_sides) = 2
"""
