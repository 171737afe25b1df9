"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = resolve_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def count_input_files(df: DataFrame) -> int:
    """Count the input files without ``df.inputFiles()``, which fetches each name from the JVM separately."""
    return len(df._jdf.inputFiles())


def block_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes`` in bytes, regardless of the unit it was configured in."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder`` in descending order, or nothing if the folder does not exist."""
    file_system, pattern = resolve_path(spark, f"{escape_glob(folder)}/*")
    entries = file_system.globStatus(pattern) or []
    for index in reversed(range(len(entries))):
        yield entries[index].getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
