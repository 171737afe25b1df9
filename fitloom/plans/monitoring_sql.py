"""DuckDB SQL equivalents of the exact (non-approximate) queries in `fitloom.plans.monitoring`."""

from fitloom.plans.inputs_sql import SCORES_CTE

CONFUSION_MATRIX = f"""
WITH {SCORES_CTE}
SELECT model_name, label, prediction, count(*) AS n_rows FROM scores GROUP BY ALL"""

ACCURACY = f"""
WITH {SCORES_CTE}
SELECT model_name, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_correct,
       n_correct / n_rows AS accuracy, floor(accuracy * 100 + 0.5)::INT AS accuracy_pct,
       greatest(avg(label), avg(1 - label)) AS majority_share
FROM scores
GROUP BY model_name"""

# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their mean rank.
ROC_AREA = f"""
WITH {SCORES_CTE}, ranked AS (
    SELECT model_name, label,
           rank() OVER (PARTITION BY model_name ORDER BY score)
               + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT model_name, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY model_name"""

ROC_CURVE = f"""
WITH {SCORES_CTE}, counts AS (
    SELECT DISTINCT model_name, score AS threshold,
           count(*) FILTER (label = 1) OVER from_top AS true_positives,
           count(*) FILTER (label = 0) OVER from_top AS false_positives,
           count(*) FILTER (label = 1) OVER model AS positives,
           count(*) FILTER (label = 0) OVER model AS negatives
    FROM scores
    WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, threshold, true_positives, false_positives,
       true_positives / nullif(positives, 0) AS tpr, false_positives / nullif(negatives, 0) AS fpr,
       (true_positives + negatives - false_positives) / (positives + negatives) AS accuracy
FROM counts"""

BEST_THRESHOLDS = f"""
SELECT DISTINCT ON (model_name) model_name, threshold, accuracy, tpr, fpr
FROM ({ROC_CURVE})
ORDER BY accuracy DESC, threshold DESC"""

CALIBRATION = f"""
WITH {SCORES_CTE}
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS n_rows,
       avg(score) AS mean_score, avg(label) AS positive_share
FROM scores
GROUP BY ALL"""
