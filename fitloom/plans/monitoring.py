"""Performance metrics for deployed classifiers, computed from logged scores and delayed ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import metrics, sketches
from fitloom.plans.inputs import load_score_log

MODEL_KEYS = ["model_name"]


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each classifier's confusion matrix."""
    return metrics.confusion_matrix(load_score_log(spark, data_dir), MODEL_KEYS)


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy and its majority-class baseline."""
    return metrics.accuracy(load_score_log(spark, data_dir), MODEL_KEYS)


def score_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC."""
    return metrics.roc_area(load_score_log(spark, data_dir), MODEL_KEYS)


def score_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.005 in a single scan, without ranking the scores."""
    return sketches.roc_area(load_score_log(spark, data_dir), MODEL_KEYS)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC curve, with the accuracy at every point for threshold selection."""
    return metrics.roc_curve(load_score_log(spark, data_dir), MODEL_KEYS)


def score_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises each classifier's accuracy."""
    return metrics.best_threshold(load_score_log(spark, data_dir), MODEL_KEYS)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate in ten equal-width score bins to check probability calibration."""
    return metrics.calibration(load_score_log(spark, data_dir), MODEL_KEYS)
