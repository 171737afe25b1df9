"""CSV ingestion, header checks, and data quality validation for the three training inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import deliveries, validation
from fitloom.runtime import run_concurrently, new_shared_path
from fitloom.sources import files
from fitloom.sources.csv_files import read_csv_headers, read_csv_lines
from fitloom.sources.datasets import (
    AUTO_MPG,
    CSV_LINES,
    TRAINING_INPUTS,
    TWEETS,
    Dataset,
)
from fitloom.sources.outcome_table import OutcomeTable
from fitloom.sources.tables import read_raw_table, read_table


def delivered_lines(
    spark: SparkSession, data_dir: str, dataset: Dataset, csv_path: str | None = None
) -> DataFrame:
    """Read raw lines from the CSV files at ``csv_path``, defaulting to the ``csv_lines`` table.

    If no path is given and that table does not exist, fall back to ``<data_dir>/<dataset>.csv``.
    """
    if csv_path is None and _has_lines_table(spark, data_dir):
        return read_table(spark, data_dir, CSV_LINES)
    return read_csv_lines(spark, csv_path or f"{data_dir}/{dataset.name}.csv", dataset)


def _read_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``csv_lines`` table, falling back to the header lines of the training inputs' CSV files."""
    paths = [(f"{data_dir}/{dataset.name}.csv", dataset) for dataset in TRAINING_INPUTS]
    existing_paths = [
        (path, dataset) for path, dataset in paths if files.exists(spark, path)
    ]
    if _has_lines_table(spark, data_dir) or not existing_paths:
        return read_table(spark, data_dir, CSV_LINES)
    return reduce(
        DataFrame.union,
        [read_csv_headers(spark, path, dataset) for path, dataset in existing_paths],
    )


def _has_lines_table(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, f"{data_dir}/{CSV_LINES.name}.parquet")


def load_lines(lines_df: DataFrame, dataset: Dataset, folder: str) -> OutcomeTable:
    """Parse the dataset's lines and append them to the table in ``folder`` as accepted or rejected rows.

    Previously loaded lines are skipped, so the load is idempotent and can be resumed after a failure.
    """
    typed_df = deliveries.type_lines(lines_df, dataset)
    table = OutcomeTable(lines_df.sparkSession, folder, typed_df.schema)
    table.add_missing(typed_df, deliveries.LINE_KEY)
    return table


def csv_read_tweets(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Parse tweet CSV lines into three string columns, flagging lines with malformed quoting."""
    return deliveries.parse_lines(
        delivered_lines(spark, data_dir, TWEETS, csv_path), TWEETS
    ).drop("line_text")


def csv_load_mpg(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load fuel test CSV lines into a typed table, quarantine invalid lines, and return the accepted rows."""
    lines_df = delivered_lines(spark, data_dir, AUTO_MPG, csv_path)
    table = load_lines(
        lines_df, AUTO_MPG, output_dir or new_shared_path(spark, "fuel-tests")
    )
    return table.accepted().select(deliveries.record_columns(AUTO_MPG))


def csv_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected CSV headers. Parsing is positional, so it cannot detect swapped columns."""
    return deliveries.compare_headers(
        _read_header_lines(spark, data_dir), TRAINING_INPUTS
    )


def input_validate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count validation errors per required column of the training inputs; if ``strict``, fail on any error."""
    reports = []
    for dataset in TRAINING_INPUTS:
        raw_df = read_table(spark, data_dir, dataset)
        if strict:
            validation.require_valid_rows(raw_df, dataset)
        reports.append(validation.build_column_report(raw_df, dataset))
    return reduce(DataFrame.union, reports)


def input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each input's valid rows, quarantine its invalid rows in full, and return the rejection reasons."""
    folder = output_dir or new_shared_path(spark, "quarantine")

    def quarantine_invalid_rows(dataset: Dataset) -> DataFrame:
        validated_df = validation.validate_rows(
            read_raw_table(spark, data_dir, dataset), dataset
        )
        table = OutcomeTable(spark, f"{folder}/{dataset.name}", validated_df.schema)
        table.create(validated_df)
        return table.rejected().select(
            F.lit(dataset.name).alias("source_table"),
            F.col(dataset.key).alias("record_id"),
            "n_faults",
            "column_name",
            "reason",
            "raw_value",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, quarantine_invalid_rows, TRAINING_INPUTS),
    )
