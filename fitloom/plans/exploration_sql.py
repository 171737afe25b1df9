"""DuckDB reference SQL for the exact (non-approximate) queries in `fitloom.plans.exploration`."""

from itertools import combinations

from fitloom.plans.exploration import LISTING_MEASURES
from fitloom.plans.inputs import FUEL_NUMERIC_COLUMNS
from fitloom.plans.inputs_sql import (
    FUEL_TESTS_CTE,
    MESSAGES_CTE,
    encode_binary_category,
    correlation,
    number,
    union_all,
)
from fitloom.sources.datasets import TRAINING_INPUTS


def _column_profile_sql(table: str, position: int, column: str, data_type: str) -> str:
    string_stats = (
        "NULL::BIGINT AS n_empty, NULL::BIGINT AS n_numbers, NULL::INT AS max_length"
    )
    if data_type == "string":
        string_stats = f"""count(*) FILTER ({column} = '') AS n_empty, count({number(column)}) AS n_numbers,
                       max(length({column}))::INT AS max_length"""
    return f"""
        SELECT '{table}' AS source_table, {position} AS position, '{column}' AS column_name,
               '{data_type}' AS data_type, count(*) - count({column}) AS n_null, {string_stats}, count(*) AS n_rows
        FROM {table}"""


COLUMN_PROFILES = union_all(
    [
        _column_profile_sql(dataset.name, position, *column)
        for dataset in TRAINING_INPUTS
        for position, column in enumerate(dataset.columns.items(), start=1)
    ]
)

FUEL_TEST_PREVIEW = (
    "SELECT *, count(*) OVER () AS n_rows FROM auto_mpg ORDER BY car_id LIMIT 5"
)

ENCODED_VALUES = f"""
SELECT column_name, raw_value, encoded, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM (
    SELECT 'sentiment', sentiment, contains(sentiment, '1')::DOUBLE FROM tweets
    UNION ALL SELECT 'doors', doors, {encode_binary_category("doors", "two")} FROM auto_specs
    UNION ALL SELECT 'body', body, {encode_binary_category("body", "sedan")} FROM auto_specs
) AS raw (column_name, raw_value, encoded)
GROUP BY column_name, raw_value, encoded"""

AUTHOR_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT author_id, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(DISTINCT tweet_id) AS n_messages, count(*) / sum(count(*)) OVER () AS row_share
FROM messages
GROUP BY author_id"""

MPG_CORRELATIONS = f"WITH {FUEL_TESTS_CTE}\n" + union_all(
    [
        f"SELECT '{x}' AS feature, count(*) AS n_rows, {correlation('mpg', x)} AS correlation FROM fuel_tests"
        for x in FUEL_NUMERIC_COLUMNS
    ]
)

YEARLY_MPG_CORRELATIONS = f"""
WITH {FUEL_TESTS_CTE}
SELECT modelyear, feature, count(*) AS n_rows, {correlation("mpg", "x")} AS correlation
FROM fuel_tests UNPIVOT (x FOR feature IN (cylinders, displacement, hp, weight, acceleration))
GROUP BY modelyear, feature"""

_TYPED_MEASURES = ", ".join(f"{number(x)} AS {x}" for x in LISTING_MEASURES)

LISTING_CORRELATIONS = f"""
WITH typed AS (
    SELECT {encode_binary_category("doors", "two")} AS doors, {encode_binary_category("body", "sedan")} AS body, {_TYPED_MEASURES} FROM auto_specs
)
""" + union_all(
    [
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows, {correlation(a, b)} AS correlation "
        f"FROM typed WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in combinations(("doors", "body", *LISTING_MEASURES), 2)
    ]
)
