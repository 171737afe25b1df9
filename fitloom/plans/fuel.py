"""The fuel model: a ridge regression of miles per gallon (MPG) on displacement, weight and acceleration."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_number, to_number
from fitloom.functions.splits import TEST, TRAIN, key_percent_bucket, split_name
from fitloom.operators import ridge
from fitloom.operators.metrics import regression_errors
from fitloom.operators.moments import (
    Moments,
    merge_moments,
    collect_moments_by_each_key,
    collect_moments_by_key,
    compute_total_moments,
)
from fitloom.operators.ridge import RidgeModel
from fitloom.plans.inputs import (
    FUEL_FEATURES,
    FUEL_LABEL,
    FUEL_NUMERIC_COLUMNS,
    FUEL_SPLIT,
    load_fuel_tests,
    filter_split,
)
from fitloom.runtime import create_local_df
from fitloom.sources.datasets import AUTO_MPG
from fitloom.sources.tables import read_table

MODEL_COLUMNS = (*FUEL_FEATURES, FUEL_LABEL)
CANDIDATE_REG_PARAMS = (0.01, 0.1, 1.0, 10.0, 100.0)
LEARNING_CURVE_STEP_PERCENT = 10
N_LARGEST_ERRORS = 20


def fit_fuel_model(
    moments: Moments | None, reg_param: float = ridge.DEFAULT_REG_PARAM
) -> RidgeModel | None:
    """Fit the fuel model from ``moments``, or return None if there is no data."""
    return (
        None
        if moments is None
        else ridge.fit_ridge(moments, FUEL_FEATURES, FUEL_LABEL, reg_param)
    )


def with_prediction(df: DataFrame, model: RidgeModel | None) -> DataFrame:
    return df.withColumn(
        "prediction", model.prediction() if model else F.lit(None).cast("double")
    )


def predict_test_rows(fuel_df: DataFrame, model: RidgeModel | None) -> DataFrame:
    """Return the test set with ``label`` and ``prediction`` columns, or no rows if ``model`` is None."""
    test_df = filter_split(fuel_df, TEST).withColumn("label", F.col(FUEL_LABEL))
    return with_prediction(test_df, model).where(F.lit(model is not None))


def build_coefficient_table(spark: SparkSession, model: RidgeModel | None) -> DataFrame:
    schema = "term string, coefficient double, raw_coefficient double"
    return create_local_df(spark, model.terms() if model else [], schema)


def build_fit_metrics_table(
    spark: SparkSession, model: RidgeModel | None, sides: dict[str, Moments]
) -> DataFrame:
    rows = [
        (name, moments.n_rows, model.rmse(moments), model.r2(moments))
        for name, moments in sides.items()
        if model
    ]
    return create_local_df(
        spark, rows, "split_name string, n_rows bigint, rmse double, r2 double"
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients fitted on the training set, in standardised and original units."""
    train_moments = compute_total_moments(
        filter_split(load_fuel_tests(spark, data_dir), TRAIN), MODEL_COLUMNS
    )
    return build_coefficient_table(spark, fit_fuel_model(train_moments))


def ridge_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 on the training and test sets. Fitting and evaluation share one scan."""
    moments_by_split = collect_moments_by_key(
        load_fuel_tests(spark, data_dir), "split_name", MODEL_COLUMNS
    )
    return build_fit_metrics_table(
        spark, fit_fuel_model(moments_by_split.get(TRAIN)), moments_by_split
    )


def ridge_errors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors by model year, to reveal bias from omitting the year as a feature."""
    fuel_df = load_fuel_tests(spark, data_dir)
    model = fit_fuel_model(
        compute_total_moments(filter_split(fuel_df, TRAIN), MODEL_COLUMNS)
    )
    return regression_errors(predict_test_rows(fuel_df, model), ["modelyear"])


def ridge_largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 rows with the largest absolute residuals, to surface data entry errors and unit mismatches."""
    fuel_df = load_fuel_tests(spark, data_dir)
    model = fit_fuel_model(compute_total_moments(fuel_df, MODEL_COLUMNS))
    residual = (F.col(FUEL_LABEL) - F.col("prediction")).alias("error")
    residuals_df = with_prediction(fuel_df, model).select(
        "car_id", "car_name", *MODEL_COLUMNS, "prediction", residual
    )
    return residuals_df.orderBy(F.abs("error").desc(), "car_id").limit(N_LARGEST_ERRORS)


def ridge_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test RMSE when training on 10% to 80% of the rows, to show whether more data would help."""
    fuel_df = load_fuel_tests(spark, data_dir).withColumn(
        "band", key_percent_bucket(AUTO_MPG.key, LEARNING_CURVE_STEP_PERCENT)
    )
    moments_by_bucket = collect_moments_by_key(fuel_df, "band", MODEL_COLUMNS)
    test_moments = merge_moments(
        [
            moments
            for bucket, moments in moments_by_bucket.items()
            if bucket > FUEL_SPLIT.train_percent
        ]
    )
    rows = []
    for percent in range(
        LEARNING_CURVE_STEP_PERCENT,
        FUEL_SPLIT.train_percent + 1,
        LEARNING_CURVE_STEP_PERCENT,
    ):
        if train_moments := merge_moments(
            [
                moments
                for bucket, moments in moments_by_bucket.items()
                if bucket <= percent
            ]
        ):
            model = fit_fuel_model(train_moments)
            rows.append(
                (
                    percent,
                    train_moments.n_rows,
                    model.rmse(train_moments),
                    model.rmse(test_moments) if test_moments else None,
                )
            )
    return create_local_df(
        spark,
        rows,
        "train_percent int, n_train bigint, train_rmse double, test_rmse double",
    )


def ridge_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-fold cross-validation RMSE per ``reg_param`` in one scan. Return no rows if a fold is empty."""
    moments_by_fold = collect_moments_by_key(
        filter_split(load_fuel_tests(spark, data_dir), TRAIN), "fold", MODEL_COLUMNS
    )
    fold_columns = ", ".join(
        f"rmse_fold{fold} double" for fold in range(FUEL_SPLIT.n_folds)
    )
    schema = f"reg_param double, {fold_columns}, mean_rmse double, is_best boolean"
    if len(moments_by_fold) < FUEL_SPLIT.n_folds:
        return create_local_df(spark, [], schema)

    folds = [moments_by_fold[fold] for fold in range(FUEL_SPLIT.n_folds)]
    rmses_by_reg = {
        reg: ridge.cross_validate_ridge(folds, FUEL_FEATURES, FUEL_LABEL, reg)
        for reg in CANDIDATE_REG_PARAMS
    }
    best_reg = CANDIDATE_REG_PARAMS[
        ridge.argmin_with_tolerance([fmean(rmses) for rmses in rmses_by_reg.values()])
    ]
    return create_local_df(
        spark,
        [
            (reg, *rmses, fmean(rmses), reg == best_reg)
            for reg, rmses in rmses_by_reg.items()
        ],
        schema,
    )


def ridge_repeated_splits(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = range(1, 21),
    train_percent: int = FUEL_SPLIT.train_percent,
) -> DataFrame:
    """Fit and evaluate the model on one train/test split per seed (20 by default), to show variance across splits."""
    train_predicates = [
        split_name(AUTO_MPG.key, train_percent, seed) == TRAIN for seed in seeds
    ]
    rows = []
    for seed, moments_by_split in zip(
        seeds,
        collect_moments_by_each_key(
            load_fuel_tests(spark, data_dir), train_predicates, MODEL_COLUMNS
        ),
    ):
        if (train_moments := moments_by_split.get(True)) and (
            test_moments := moments_by_split.get(False)
        ):
            model = fit_fuel_model(train_moments)
            fit_results = (
                model.intercept,
                *model.coefficients,
                model.rmse(test_moments),
                model.r2(test_moments),
            )
            rows.append((seed, train_moments.n_rows, test_moments.n_rows, *fit_results))
    coef_columns = ", ".join(f"b_{name} double" for name in FUEL_FEATURES)
    schema = f"seed int, n_train bigint, n_test bigint, intercept double, {coef_columns}, rmse double, r2 double"
    return create_local_df(spark, rows, schema)


def ridge_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six candidate features by forward selection. All 21 fits share one scan."""
    moments = compute_total_moments(
        load_fuel_tests(spark, data_dir), FUEL_NUMERIC_COLUMNS
    )
    candidates = [column for column in FUEL_NUMERIC_COLUMNS if column != FUEL_LABEL]
    steps = (
        ridge.run_forward_selection(moments, candidates, FUEL_LABEL) if moments else []
    )
    rows = [(step_no, *step) for step_no, step in enumerate(steps, start=1)]
    return create_local_df(spark, rows, "step_no int, feature string, rmse double")


def ridge_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each make, taken from the first word of ``car_name``."""
    make = F.lower(F.substring_index(F.ltrim("car_name"), " ", 1))
    fuel_df = load_fuel_tests(spark, data_dir).withColumn("make", make)
    return ridge.fit_ridge_per_group(fuel_df, ["make"], FUEL_FEATURES, FUEL_LABEL)


def ridge_fill_missing_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or non-numeric MPG values using a model fitted on all valid rows."""
    model = fit_fuel_model(
        compute_total_moments(load_fuel_tests(spark, data_dir), MODEL_COLUMNS)
    )
    missing_mpg_df = (
        read_table(spark, data_dir, AUTO_MPG)
        .where(~is_number(FUEL_LABEL))
        .withColumns({name: to_number(name) for name in FUEL_FEATURES})
        .dropna(subset=list(FUEL_FEATURES))
    )
    return with_prediction(missing_mpg_df, model).select("car_id", "prediction")
