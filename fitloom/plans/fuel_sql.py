"""DuckDB reference SQL for the queries in `fitloom.plans.fuel` that use the three-feature model."""

from fitloom.plans.inputs_sql import (
    FUEL_TESTS_CTE,
    correlation,
    sample_stddev,
    key_percentile,
    number,
)

_D = "displacement"
_W = "weight"
_A = "acceleration"


def ridge_models_sql(
    source: str, group_key: str = "0", reg_params: str = "[1.0]"
) -> str:
    """Build the ``models`` CTE: one ridge model on ``source`` per ``group_key`` and penalty, solved by Cramer's rule.

    For feature ``i``, ``m<i>`` is the mean, ``s<i>`` the standard deviation, ``b<i>`` the standardised
    coefficient and ``w<i>`` the coefficient in original units.
    """
    return f"""statistics AS (
        SELECT {group_key} AS part, count(*) AS n_rows, avg(mpg) AS intercept, {sample_stddev("mpg")} AS sy,
               avg({_D}) AS m1, avg({_W}) AS m2, avg({_A}) AS m3,
               {sample_stddev(_D)} AS s1, {sample_stddev(_W)} AS s2, {sample_stddev(_A)} AS s3,
               coalesce({correlation(_D, _W)}, 0) AS r12,
               coalesce({correlation(_D, _A)}, 0) AS r13,
               coalesce({correlation(_W, _A)}, 0) AS r23,
               coalesce({correlation(_D, "mpg")}, 0) * sy AS c1,
               coalesce({correlation(_W, "mpg")}, 0) * sy AS c2,
               coalesce({correlation(_A, "mpg")}, 0) * sy AS c3
        FROM {source}
        GROUP BY part
    ), systems AS (
        SELECT *, 1 + reg_param / if(sy = 0, 1, sy * sqrt((n_rows - 1) / n_rows)) AS d,
               d * d * d + 2 * r12 * r13 * r23 - d * (r12 * r12 + r13 * r13 + r23 * r23) AS det
        FROM (SELECT *, unnest({reg_params}::DOUBLE[]) AS reg_param FROM statistics)
    ), solutions AS (
        SELECT *,
               (c1 * (d * d - r23 * r23) + c2 * (r13 * r23 - d * r12) + c3 * (r12 * r23 - d * r13)) / det AS b1,
               (c1 * (r13 * r23 - d * r12) + c2 * (d * d - r13 * r13) + c3 * (r12 * r13 - d * r23)) / det AS b2,
               (c1 * (r12 * r23 - d * r13) + c2 * (r12 * r13 - d * r23) + c3 * (d * d - r12 * r12)) / det AS b3
        FROM systems
    ), models AS (
        SELECT *, if(s1 = 0, 0, b1 / s1) AS w1, if(s2 = 0, 0, b2 / s2) AS w2, if(s3 = 0, 0, b3 / s3) AS w3,
               intercept - w1 * m1 - w2 * m2 - w3 * m3 AS w0
        FROM solutions
    )"""


TERMS = f"unnest(['intercept', '{_D}', '{_W}', '{_A}']) AS term, unnest([intercept, b1, b2, b3]) AS coefficient"

TRAINING = "fuel_tests WHERE split_name = 'train'"
PREDICTION_EXPR = f"(w0 + w1 * {_D} + w2 * {_W} + w3 * {_A})"
_RESIDUAL_EXPR = f"(mpg - {PREDICTION_EXPR})"
_RMSE_EXPR = f"sqrt(avg({_RESIDUAL_EXPR} ** 2))"
_R2_EXPR = f"CASE WHEN min(mpg) < max(mpg) THEN 1 - avg({_RESIDUAL_EXPR} ** 2) / var_pop(mpg) END"

COEFFICIENTS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql(TRAINING)}
SELECT {TERMS}, unnest([w0, w1, w2, w3]) AS raw_coefficient FROM models"""

FIT_QUALITY = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql(TRAINING)}
SELECT split_name, count(*) AS n_rows, {_RMSE_EXPR} AS rmse, {_R2_EXPR} AS r2
FROM fuel_tests JOIN models ON part = 0
GROUP BY split_name"""

YEARLY_ERRORS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql(TRAINING)}
SELECT modelyear, count(*) AS n_rows, avg({_RESIDUAL_EXPR}) AS mean_error, {_RMSE_EXPR} AS rmse,
       max(abs({_RESIDUAL_EXPR})) AS max_abs_error
FROM fuel_tests JOIN models ON part = 0
WHERE split_name = 'test'
GROUP BY modelyear"""

LARGEST_ERRORS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql("fuel_tests")}
SELECT car_id, car_name, {_D}, {_W}, {_A}, mpg, {PREDICTION_EXPR} AS prediction, {_RESIDUAL_EXPR} AS error
FROM fuel_tests JOIN models ON part = 0
ORDER BY abs({_RESIDUAL_EXPR}) DESC, car_id
LIMIT 20"""

LEARNING_CURVE = f"""
WITH {FUEL_TESTS_CTE},
steps AS (SELECT *, unnest(generate_series(10, 80, 10))::INT AS train_percent FROM fuel_tests),
{ridge_models_sql("steps WHERE percentile < train_percent", "train_percent")}
SELECT train_percent, n_rows AS n_train,
       sqrt(avg({_RESIDUAL_EXPR} ** 2) FILTER (percentile < train_percent)) AS train_rmse,
       sqrt(avg({_RESIDUAL_EXPR} ** 2) FILTER (split_name = 'test')) AS test_rmse
FROM steps JOIN models ON part = train_percent
GROUP BY ALL"""

FOLD_ERRORS = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql(TRAINING, "fold", "[0.01, 0.1, 1, 10, 100]")}, errors AS (
    SELECT reg_param,
           sqrt(avg({_RESIDUAL_EXPR} ** 2) FILTER (fold = 0)) AS rmse_fold0,
           sqrt(avg({_RESIDUAL_EXPR} ** 2) FILTER (fold = 1)) AS rmse_fold1,
           (rmse_fold0 + rmse_fold1) / 2 AS mean_rmse
    FROM fuel_tests JOIN models ON part = 1 - fold
    WHERE split_name = 'train'
    GROUP BY reg_param
)
SELECT *, row_number() OVER (ORDER BY mean_rmse, reg_param) = 1 AS is_best FROM errors"""

REPEATED_SPLITS = f"""
WITH {FUEL_TESTS_CTE}, draws AS (
    SELECT *, {key_percentile("(seed || ':' || car_id)")} < 80 AS trains
    FROM (SELECT *, unnest(generate_series(1, 20))::INT AS seed FROM fuel_tests)
), {ridge_models_sql("draws WHERE trains", "seed")}
SELECT seed, n_rows AS n_train, count(*) AS n_test, intercept, b1 AS b_displacement, b2 AS b_weight,
       b3 AS b_acceleration, {_RMSE_EXPR} AS rmse, {_R2_EXPR} AS r2
FROM draws JOIN models ON part = seed
WHERE NOT trains
GROUP BY ALL"""

MODELS_PER_MAKE = f"""
WITH {FUEL_TESTS_CTE},
cars AS (SELECT *, split_part(lower(ltrim(car_name, ' ')), ' ', 1) AS make FROM fuel_tests),
{ridge_models_sql("cars", "make")}
SELECT make, n_rows, intercept, b1 AS b_displacement, b2 AS b_weight, b3 AS b_acceleration, {_R2_EXPR} AS r2
FROM cars JOIN models ON part = make
GROUP BY ALL"""

IMPUTED_MPG = f"""
WITH {FUEL_TESTS_CTE}, {ridge_models_sql("fuel_tests")}, unmeasured AS (
    SELECT * FROM (
        SELECT car_id, {number(_D)} AS {_D}, {number(_W)} AS {_W}, {number(_A)} AS {_A}
        FROM auto_mpg WHERE {number("mpg")} IS NULL
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT car_id, {PREDICTION_EXPR} AS prediction FROM unmeasured LEFT JOIN models ON part = 0"""
