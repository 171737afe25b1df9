"""DuckDB SQL equivalents of the queries in `fitloom.jobs.regress`."""

from fitloom.plans.fuel_sql import PREDICTION_EXPR, TRAINING, ridge_models_sql
from fitloom.plans.inputs_sql import FUEL_TESTS_CTE
from fitloom.plans.intake_sql import LOADED_FUEL_TESTS

TEST_PREDICTIONS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql(TRAINING)}
SELECT car_id, mpg AS label, displacement, weight, acceleration, {PREDICTION_EXPR} AS prediction
FROM fuel_tests JOIN models ON part = 0
WHERE split_name = 'test'
"""

FILE_DIAGNOSTICS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql("fuel_tests")}, features AS (
    SELECT file_id, mpg - {PREDICTION_EXPR} AS error, unnest(['displacement', 'weight', 'acceleration']) AS feature,
           unnest([displacement, weight, acceleration]) AS x, unnest([m1, m2, m3]) AS train_mean,
           unnest([s1, s2, s3]) AS train_std
    FROM ({LOADED_FUEL_TESTS}) JOIN models ON part = 0
)
SELECT file_id, feature, train_mean, train_std, count(*) AS n_rows,
       avg(if(train_std = 0, 0, (x - train_mean) / train_std)) AS mean_z,
       avg(error) AS mean_error, sqrt(avg(error ** 2)) AS rmse
FROM features
GROUP BY ALL
"""
