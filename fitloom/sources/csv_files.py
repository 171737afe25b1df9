"""Readers for CSV files with a header line, parsed by position with an explicit all-string schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.csv_fields import is_non_blank, named_fields, split_fields
from fitloom.operators.joins import lookup_join
from fitloom.runtime import with_columns_no_inline, materialize
from fitloom.sources.datasets import MALFORMED_LINE_COLUMN, Dataset


def read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a CSV file or directory into the dataset's table schema, plus `MALFORMED_LINE_COLUMN`.

    Headers and blank lines are skipped. A line with malformed quoting keeps its raw text in that column and has
    null in every field, so it cannot pass as valid. Columns missing from the CSV are null. If the dataset has no
    id field, records are numbered from 1 in file name and line order; a source id that is not an integer is
    replaced by a hash of the line.
    """
    lines_df = _read_numbered_lines(spark, path).where(
        (F.col("line_no") > 1) & is_non_blank("value")
    )
    fields = named_fields("fields", dataset.csv_columns)
    key = F.col("record_no")
    if "raw_id" in fields:
        key = F.coalesce(fields["raw_id"].try_cast("bigint"), F.xxhash64("value"))
    null_cols = {
        column: F.lit(None).cast(data_type)
        for column, data_type in dataset.columns.items()
    }
    columns = (
        null_cols
        | fields
        | {
            dataset.key: key,
            MALFORMED_LINE_COLUMN: F.when(F.isnull("fields"), F.col("value")),
        }
    )
    parsed_df = with_columns_no_inline(lines_df, {"fields": split_fields("value")})
    return parsed_df.withColumns(columns).select(
        *dataset.columns, MALFORMED_LINE_COLUMN
    )


def read_csv_lines(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a CSV file or directory as unparsed lines with the ``csv_lines`` table schema.

    ``file_id`` is the ``xxhash64`` of the file's URI, so it stays stable when new files arrive.
    """
    return _read_numbered_lines(spark, path).select(
        F.xxhash64("_file").alias("file_id"),
        "line_no",
        F.lit(dataset.name).alias("dataset"),
        F.col("value").alias("line_text"),
    )


def read_csv_headers(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read each file's header line in the `read_csv_lines` format, using only the file's first block."""
    first_blocks_df = spark.read.text(path).where(
        F.col("_metadata.file_block_start") == 0
    )
    lines_df = first_blocks_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "value",
        F.monotonically_increasing_id().alias("position"),
    )
    headers_df = lines_df.groupBy("file_id").agg(
        F.min_by("value", "position").alias("line_text")
    )
    return headers_df.selectExpr(
        "file_id", "1L AS line_no", f"'{dataset.name}' AS dataset", "line_text"
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a per-file ``line_no`` and a global ``record_no`` that does not count headers.

    Lines are numbered locally within each file block. The window functions run only over the block line counts
    (one row per block), and the resulting offsets are joined back to the lines.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    sizes_df = lines_df.groupBy("_file", "_block_start").agg(
        F.count("*").alias("_size"), F.min("_position").alias("first")
    )
    n_records = F.col("_size") - (F.col("_block_start") == 0).cast("int")
    running_totals = {
        "line_no": F.sum("_size").over(
            Window.partitionBy("_file").orderBy("_block_start")
        ),
        "record_no": F.sum(n_records).over(Window.orderBy("_file", "_block_start")),
    }
    last_position = F.col("first") + F.col("_size") - 1
    block_key = F.concat_ws(" ", "_block_start", "_file").alias("_block")
    offsets_df = materialize(
        sizes_df.select(
            block_key,
            "_size",
            *[
                (total - last_position).alias(name)
                for name, total in running_totals.items()
            ],
        )
    )
    joined_df = lookup_join(
        lines_df.select("*", block_key), offsets_df, "_block", uses="_size"
    )
    return joined_df.withColumns(
        {name: F.col("_position") + F.col(name) for name in running_totals}
    )
