"""DuckDB batch queries that give the expected final output of the streaming jobs with exact results."""

from fitloom.plans.fuel_sql import TERMS, ridge_models_sql
from fitloom.plans.inputs_sql import (
    FUEL_TESTS_CTE,
    MESSAGES_CTE,
    SCORES_CTE,
    encode_binary_category,
    number,
    tokenize,
)
from fitloom.plans.intake_sql import data_lines_cte

INGESTED_LISTINGS = f"""
WITH {data_lines_cte("auto_specs")}
SELECT * FROM (
    SELECT file_id, line_no, {encode_binary_category("fields[4]", "two")} AS doors, {encode_binary_category("fields[5]", "sedan")} AS body,
           {number("fields[8]")} AS hp, {number("fields[9]")} AS rpm, {number("fields[10]")} AS mpg
    FROM lines
)
WHERE COLUMNS(*) IS NOT NULL"""

DAILY_ACCURACY = f"""
WITH {SCORES_CTE}
SELECT model_name, scored_at::DATE AS score_date,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       avg((prediction = label)::INT) AS accuracy
FROM (SELECT DISTINCT ON (score_id) * FROM scores)
GROUP BY ALL"""

UNSEEN_TERMS = f"""
WITH {MESSAGES_CTE}, known AS (SELECT DISTINCT unnest(words) AS term FROM messages), feed AS (
    SELECT date_trunc('hour', posted_at) AS hour_start, {tokenize("tweet")} AS words
    FROM tweet_feed WHERE tweet IS NOT NULL
), items AS (
    SELECT hour_start, NULL AS term FROM feed
    UNION ALL
    SELECT hour_start, unnest([word FOR word IN words IF word <> '']) FROM feed
)
SELECT hour_start, count(*) - count(items.term) AS n_rows, count(items.term) AS n_tokens,
       count(items.term) - count(known.term) AS n_unseen, n_unseen / nullif(n_tokens, 0) AS unseen_share
FROM items LEFT JOIN known ON items.term = known.term
GROUP BY hour_start"""

REFITTED_MODEL = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql("fuel_tests")}
SELECT {TERMS}, n_rows, unnest([NULL, m1, m2, m3]) AS mean_value, unnest([NULL, s1, s2, s3]) AS std_value
FROM models"""
