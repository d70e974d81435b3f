"""DuckDB SQL for confusion matrices, F1 scores and decision thresholds."""

VALID_SCORES = """
    SELECT *, (probability > 0.3::DOUBLE)::INTEGER AS prediction
    FROM score_log
    WHERE final_status IN (0, 1) AND probability BETWEEN 0 AND 1
"""

CONFUSION_CELLS = """
    count(*) FILTER (final_status = 0 AND prediction = 0) AS tn,
    count(*) FILTER (final_status = 0 AND prediction = 1) AS fp,
    count(*) FILTER (final_status = 1 AND prediction = 0) AS fn,
    count(*) FILTER (final_status = 1 AND prediction = 1) AS tp
"""

_F1_FAILED = "coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)"
_F1_FUNDED = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
F1 = f"((tn + fp) * {_F1_FAILED} + (fn + tp) * {_F1_FUNDED}) / (tn + fp + fn + tp)"

CONFUSION_MATRICES = f"""
    SELECT model_id, final_status, prediction, count(*) AS count FROM ({VALID_SCORES}) GROUP BY ALL
"""

F1_SCORES = f"""
    SELECT model_id, tn + fp + fn + tp AS n_rows,
        {_F1_FAILED} AS f1_failed, {_F1_FUNDED} AS f1_funded, {F1} AS f1
    FROM (SELECT model_id, {CONFUSION_CELLS} FROM ({VALID_SCORES}) GROUP BY model_id)
"""

CLASS_SCORES = f"""
    SELECT model_id, country2, label,
        count(*) FILTER (final_status = label) AS n_true,
        count(*) FILTER (prediction = label) AS n_predicted,
        count(*) FILTER (final_status = label AND prediction = label) AS n_correct,
        coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
        coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall,
        coalesce(2 * n_correct / nullif(n_true + n_predicted, 0), 0) AS class_f1
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({VALID_SCORES}))
    GROUP BY model_id, country2, label
"""

THRESHOLD_SWEEP = f"""
    WITH decided AS (
        SELECT * REPLACE ((probability > threshold_pct / 100)::INTEGER AS prediction)
        FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM ({VALID_SCORES}))
    )
    SELECT *, {F1} AS f1
    FROM (SELECT model_id, threshold_pct, {CONFUSION_CELLS} FROM decided GROUP BY model_id, threshold_pct)
"""

BEST_THRESHOLDS = f"""
    WITH cells AS (
        SELECT DISTINCT model_id, probability,
            count(*) FILTER (final_status = 0) OVER so_far AS tn,
            count(*) FILTER (final_status = 1) OVER so_far AS fn,
            count(*) FILTER (final_status = 0) OVER whole - tn AS fp,
            count(*) FILTER (final_status = 1) OVER whole - fn AS tp
        FROM ({VALID_SCORES})
        WINDOW whole AS (PARTITION BY model_id), so_far AS (whole ORDER BY probability)
    )
    SELECT model_id, count(*) AS n_candidates,
        last(probability ORDER BY score, probability) AS threshold,
        max(score) AS best_f1, any_value(f1) AS default_f1
    FROM (SELECT *, {F1} AS score FROM cells) JOIN ({F1_SCORES}) USING (model_id)
    GROUP BY model_id
"""

# Compute AUC with the rank-sum (Mann-Whitney U) formula.
ROC_AUC = f"""
    WITH ranked AS (
        SELECT model_id, final_status, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
        FROM ({VALID_SCORES})
        WINDOW upward AS (PARTITION BY model_id ORDER BY probability)
    )
    SELECT model_id,
        count(*) FILTER (final_status = 0) AS n_failed,
        count(*) FILTER (final_status = 1) AS n_funded,
        (sum(mid_rank * final_status) - n_funded * (n_funded + 1) / 2)
            / nullif(n_failed * n_funded, 0) AS auc
    FROM ranked
    GROUP BY model_id
"""

CALIBRATION = f"""
    SELECT model_id, least(floor(probability * 10), 9)::INTEGER AS bin, count(*) AS n_rows,
        avg(probability) AS mean_probability, avg(final_status) AS success_rate
    FROM ({VALID_SCORES})
    GROUP BY model_id, bin
"""
