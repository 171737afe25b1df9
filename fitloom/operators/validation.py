"""Validate raw rows against a dataset's required fields: parse valid rows and report errors for the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.profiling import row_count
from fitloom.runtime import with_columns_no_inline
from fitloom.sources.datasets import MALFORMED_LINE_COLUMN, Dataset


class InvalidInputError(ValueError):
    """Raised by strict validation when a required value is null or malformed."""


def clean(raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows with their key, typed fields and the raw columns listed in ``keep``."""
    valid_df = raw_df.where(
        " AND ".join(f"{field.column} IS NOT NULL" for field in dataset.fields)
    )
    if numeric_cols := {
        field.name: field.value() for field in dataset.fields if field.numeric
    }:
        valid_df = with_columns_no_inline(valid_df, numeric_cols).dropna(
            subset=list(numeric_cols)
        )
    text_cols = {
        field.name: field.value() for field in dataset.fields if not field.numeric
    }
    return valid_df.withColumns(text_cols).select(
        dataset.key, *[field.name for field in dataset.fields], *keep
    )


def with_typed_fields(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``typed`` struct with the parsed value of each required field, or null where it is invalid."""
    return with_columns_no_inline(
        raw_df,
        {
            "typed": F.struct(
                *[field.value().alias(field.name) for field in dataset.fields]
            )
        },
    )


def with_faults(typed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the error count ``n_faults`` and the first error's ``column_name``, ``reason`` and ``raw_value``.

    Expects the output of `with_typed_fields`. The reason is ``'null'`` or ``'malformed'``, or null for a valid row.
    An unparseable CSV line gets the reason ``'broken'``, a null ``column_name`` and the full line as ``raw_value``.
    """
    columns = [field.column for field in dataset.fields]
    first_error_index = F.expr("int(array_position(_faulty, true) - 1)")
    error_cols = {
        "n_faults": F.expr("size(array_remove(_faulty, false))"),
        "column_name": F.get(F.lit(columns), first_error_index),
        "raw_value": F.get(F.array(*columns), first_error_index),
    }
    validated_df = (
        typed_df.withColumn(
            "_faulty", F.expr(f"array({', '.join(_build_fault_predicates(dataset))})")
        )
        .withColumns(error_cols)
        .withColumn(
            "reason",
            F.expr(
                "CASE WHEN n_faults > 0 THEN nvl2(raw_value, 'malformed', 'null') END"
            ),
        )
        .drop("_faulty")
    )
    if MALFORMED_LINE_COLUMN not in typed_df.columns:
        return validated_df
    overrides = {
        "reason": F.lit("broken"),
        "column_name": F.lit(None),
        "raw_value": F.col(MALFORMED_LINE_COLUMN),
    }
    return validated_df.withColumns(
        {
            name: F.nvl2(MALFORMED_LINE_COLUMN, value, name)
            for name, value in overrides.items()
        }
    )


def validate_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return all raw rows with the validation columns added by `with_faults`."""
    return with_faults(with_typed_fields(raw_df, dataset), dataset).drop("typed")


def get_rejected_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that `clean` drops, with the same columns as `validate_rows`."""
    invalid_df = with_typed_fields(raw_df, dataset).where(
        " OR ".join(_build_fault_predicates(dataset))
    )
    return with_faults(invalid_df, dataset).drop("typed")


def _build_fault_predicates(dataset: Dataset) -> list[str]:
    return [f"typed.{field.name} IS NULL" for field in dataset.fields]


def require_valid_rows(raw_df: DataFrame, dataset: Dataset) -> None:
    """Raise `InvalidInputError` if any row is invalid, reporting the table, column and one offending value."""
    require_no_rejected_rows(get_rejected_rows(raw_df, dataset), dataset)


def require_no_rejected_rows(rejected_df: DataFrame, dataset: Dataset) -> None:
    """Raise `InvalidInputError` if ``rejected_df`` has any rows. Like `require_valid_rows`, without revalidating."""
    rejected_row = rejected_df.first()
    if rejected_row is not None:
        raise InvalidInputError(
            f"{dataset.name}.{rejected_row.column_name or 'line'} is {rejected_row.reason} where {dataset.key} is "
            f"{rejected_row[dataset.key]}: {rejected_row.raw_value!r}"
        )


def build_column_report(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the null, sentinel and malformed values of each required column in a single scan."""
    counts = [
        F.struct(
            F.lit(field.column),
            F.array(
                F.count(field.column),
                F.count_if(field.is_unknown()),
                F.count_if(field.is_usable()),
            ),
        )
        for field in dataset.fields
    ]
    return (
        raw_df.agg(F.count("*").alias("n_rows"), F.array(*counts).alias("columns"))
        .selectExpr("n_rows", "inline(columns) AS (column_name, counts)")
        .selectExpr(
            "*",
            "counts[0] AS n_filled",
            "counts[1] AS n_sentinel",
            "counts[2] AS n_usable",
        )
        .selectExpr(
            f"'{dataset.name}' AS source_table",
            "column_name",
            "n_rows",
            "n_rows - n_filled AS n_null",
            "n_sentinel",
            "n_filled - n_usable AS n_malformed",
            "n_usable = n_rows AS passed",
        )
    )


def build_encoding_report(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each distinct raw value of the encoded columns with its encoded value, row count and share of rows."""
    encodings = [
        F.struct(
            F.lit(field.column).alias("column_name"),
            F.col(field.column).alias("raw_value"),
            field.value().alias("encoded"),
        )
        for field in dataset.fields
        if field.encode
    ]
    return (
        raw_df.select(F.inline(F.array(*encodings)))
        .groupBy("column_name", "raw_value", "encoded")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("row_share", F.col("n_rows") / row_count(raw_df))
    )
