"""Spark runtime utilities: shared storage, lineage truncation, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")

_temp_dirs_to_delete: ContextVar[list | None] = ContextVar(
    "scratch_to_release", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory when none is configured.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory. Paths are grouped by application id for easy cleanup."""
    return f"{get_shared_dir(spark)}/fitloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back; fail if ``path`` exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_temp_dir(spark: SparkSession, write_fn: Callable[[str], object]) -> str:
    """Call ``write_fn`` on a new temporary path and return it. The directory is deleted on application exit."""
    temp_dir = new_shared_path(spark, "scratch")
    write_fn(temp_dir)
    file_system, hadoop_path = files.resolve_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    if (dirs_to_delete := _temp_dirs_to_delete.get()) is not None:
        dirs_to_delete.append((file_system, hadoop_path))
    return temp_dir


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the temporary directories created in this block or decorated function when it exits.

    Any result needed afterwards must be written elsewhere or collected first.
    """
    dirs_to_delete: list = []
    token = _temp_dirs_to_delete.set(dirs_to_delete)
    try:
        yield
    finally:
        _temp_dirs_to_delete.reset(token)
        for file_system, hadoop_path in dirs_to_delete:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so executor loss cannot change the result.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = write_temp_dir(
        spark, lambda path: rows.write.parquet(path, compression=compression)
    )
    return spark.read.schema(rows.schema).parquet(temp_dir)


def with_columns_no_inline(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent Catalyst from inlining their expressions downstream.

    Predicate pushdown, for example, would copy them into a later filter and evaluate them twice. Catalyst does
    not inline expressions wrapped in a generator.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(struct_col)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed.

    A DataFrame that was already cached is not unpersisted on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run one Spark action per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
