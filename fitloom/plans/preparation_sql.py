"""DuckDB SQL equivalents of the queries in `fitloom.plans.preparation`."""

from fitloom.plans.inputs import FUEL_FEATURES, LISTING_FEATURES
from fitloom.plans.inputs_sql import (
    FUEL_TESTS_CTE,
    LISTINGS_CTE,
    MESSAGES_CTE,
    sample_stddev,
    key_percentile,
    number,
    standardize,
    union_all,
)

CLEAN_MESSAGES = f"WITH {MESSAGES_CTE} SELECT tweet_id, label, tweet FROM messages"

CLEAN_LISTINGS = (
    f"WITH {LISTINGS_CTE} SELECT spec_id, doors, body, hp, rpm, mpg FROM listings"
)

CLEAN_FUEL_TESTS = f"WITH {FUEL_TESTS_CTE} SELECT * EXCLUDE (percentile, split_name, fold) FROM fuel_tests"

IMPUTED_HORSEPOWER = f"""
SELECT car_id, if(horsepower = '?', avg(measured) OVER (), measured) AS hp,
       CASE WHEN horsepower = '?' THEN 'imputed' WHEN measured IS NULL THEN 'invalid' ELSE 'measured' END
           AS origin
FROM (SELECT car_id, horsepower, {number("horsepower")} AS measured FROM auto_mpg)"""

LISTING_ROW_IDS = f"""
WITH {LISTINGS_CTE}
SELECT spec_id, row_number() OVER (ORDER BY spec_id) AS row_id FROM listings"""

MESSAGE_SPLIT = f"""
SELECT tweet_id, if(h < 70, 'train', 'test') AS split_name, if(h < 70, h % 2, NULL)::INT AS fold
FROM (SELECT tweet_id, {key_percentile("tweet_id")} AS h FROM tweets)"""

SCALER_STATISTICS = f"WITH {LISTINGS_CTE}\n" + union_all(
    [
        f"SELECT '{col}' AS feature, count(*) AS n_rows, avg({col}) AS mean_value, {sample_stddev(col)} AS std_value "
        "FROM listings"
        for col in LISTING_FEATURES
    ]
)

SCALED_LISTINGS = f"""
WITH {LISTINGS_CTE}
SELECT spec_id, [{", ".join(LISTING_FEATURES)}] AS features,
       [{", ".join(standardize(col, "listings") for col in LISTING_FEATURES)}] AS scaled_features
FROM listings"""

_SCALED_FUEL_FEATURES = ", ".join(
    f"{standardize(col, 'training')} AS z_{col}" for col in FUEL_FEATURES
)

SCALED_FUEL_TESTS = f"""
WITH {FUEL_TESTS_CTE}, training AS (SELECT * FROM fuel_tests WHERE split_name = 'train')
SELECT car_id, split_name, mpg AS label, {_SCALED_FUEL_FEATURES} FROM fuel_tests"""

SCALED_EMBEDDINGS = f"""
WITH elements AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(64)) AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), places AS (
    SELECT place, avg(x) AS mean, {sample_stddev("x")} AS std FROM elements GROUP BY place
)
SELECT vec_id, list(if(std = 0, 0, (x - mean) / std) ORDER BY place) AS scaled_features
FROM elements JOIN places USING (place)
GROUP BY vec_id"""
