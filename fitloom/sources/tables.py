"""Batch and streaming readers for the input datasets."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources import files
from fitloom.sources.csv_files import read_csv
from fitloom.sources.datasets import MALFORMED_LINE_COLUMN, Dataset

# Maximum input size per micro-batch; a larger backlog is split across several batches.
MAX_BATCH_BYTES = 256 * 2**30

_ROW_GROUP_BYTES = 128 * 2**20
# Minimum input size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 128 * 2**10


def read_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset with `read_raw_table`, keeping only its declared columns."""
    return read_raw_table(spark, data_dir, dataset).drop(MALFORMED_LINE_COLUMN)


def read_raw_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to ``<data_dir>/<name>.csv`` if only that exists.

    Either path may be a file or a folder. CSV input has an extra column for the raw text of malformed lines.
    """
    base_path = f"{data_dir}/{dataset.name}"
    only_csv = not files.exists(spark, f"{base_path}.parquet") and files.exists(
        spark, f"{base_path}.csv"
    )
    file_format = "csv" if only_csv else "parquet"
    return read_path(spark, f"{base_path}.{file_format}", dataset, file_format)


def read_path(
    spark: SparkSession, path: str, dataset: Dataset, file_format: str
) -> DataFrame:
    """Read the files at ``path`` using the dataset's declared schema, without schema inference."""
    if file_format == "csv":
        return read_csv(spark, path, dataset)
    return spark.read.schema(dataset.schema).format(file_format).load(path)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new files at ``<data_dir>/<name>.parquet`` as a stream."""
    path = f"{data_dir}/{dataset.name}.parquet"
    reader = spark.readStream.schema(dataset.schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts folders and glob patterns, so match a single file with a glob.
        path = f"{files.escape_glob(data_dir)}/{{{dataset.name}.parquet}}"
    return reader.parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive per-row work.

    A small Parquet file often has a single row group, which only one task can read. Larger inputs are
    returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if files.count_input_files(df) >= parallelism:
        return df
    paths = df.inputFiles()
    n_bytes = sum(files.get_file_size(spark, path) for path in paths)
    if n_bytes > min(_ROW_GROUP_BYTES, parallelism * files.block_bytes(spark)):
        return df
    n_partitions = min(parallelism, n_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(n_partitions) if len(paths) < n_partitions else df
