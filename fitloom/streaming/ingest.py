"""Streaming ingestion of raw CSV lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fitloom.operators.deliveries import REJECTION_COLUMNS, record_columns, type_lines
from fitloom.runtime import new_shared_path, create_local_df
from fitloom.sources.datasets import AUTO_SPECS, CSV_LINES, Dataset
from fitloom.sources.outcome_table import OutcomeTable
from fitloom.sources.tables import read_stream
from fitloom.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Appends a dataset's valid lines to a typed table and its rejected lines, with reasons, to a second table.

    The job is stateless and requires no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        super().__init__(spark, folder)
        self._dataset = dataset
        schema = type_lines(
            create_local_df(spark, [], CSV_LINES.schema), dataset
        ).schema
        self._table = OutcomeTable(spark, f"{folder}/{dataset.name}", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._table.stream_writer(type_lines(stream_df, self._dataset))

    def result(self) -> DataFrame:
        return self._table.accepted().select(record_columns(self._dataset))

    def rejected_lines(self) -> DataFrame:
        return self._table.rejected().select(REJECTION_COLUMNS)


def stream_specs_ingest(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Ingest all available CSV lines and return the typed table of car listings."""
    job = LineIngest(
        spark, job_dir or new_shared_path(spark, "specs-ingest"), AUTO_SPECS
    )
    return job.catch_up(read_stream(spark, data_dir, CSV_LINES))
