"""Versioned storage for outputs that are written repeatedly, such as a model after each micro-batch."""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import create_local_df
from fitloom.sources import files


class Version(NamedTuple):
    number: int
    path: str


class VersionStore:
    """A folder of numbered versions, each published atomically.

    A version is written to a unique path and then committed with an empty marker file. Nothing is
    renamed or overwritten, so this is also safe on object stores. Republishing a number, as a retried
    micro-batch does, supersedes the earlier attempt. If ``keep`` is set, only that many versions are
    retained and older ones are deleted by `retire`.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._markers = f"{folder}/published"
        self._published_here: list[tuple[int, str]] = []

    def publish(self, version_number: int, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new path, commit it as ``version_number``, and return the path."""
        name = f"{version_number:012d}-{time.time_ns()}"
        write_fn(f"{self._folder}/{name}")
        files.write_text(self._spark, f"{self._markers}/{name}", "")
        self._published_here.append((version_number, name))
        if self._keep:
            version_numbers = sorted(
                {version_number for version_number, _ in self._published_here}
            )
            self.retire(before=version_numbers[-self._keep :][0])
        return f"{self._folder}/{name}"

    def newest_first(self, before: float = math.inf) -> Iterator[Version]:
        """Yield the versions numbered below ``before``, in descending order."""
        for name in files.list_names_descending(self._spark, self._markers):
            version_number = int(name.partition("-")[0])
            if version_number < before:
                yield Version(version_number, f"{self._folder}/{name}")
                before = version_number

    def latest(self, before: float = math.inf) -> Version | None:
        return next(self.newest_first(before), None)

    def once(self, write_fn: Callable[[str], object]) -> str:
        """Return the path of the latest version, creating one with ``write_fn`` if none exists."""
        existing = self.latest()
        return existing.path if existing else self.publish(0, write_fn)

    def retire(self, before: int) -> None:
        """Delete the versions below ``before`` published by this instance. Versions from other runs are retained."""
        while self._published_here and self._published_here[0][0] < before:
            _, name = self._published_here.pop(0)
            for path in (f"{self._markers}/{name}", f"{self._folder}/{name}"):
                file_system, hadoop_path = files.resolve_path(self._spark, path)
                file_system.delete(hadoop_path, True)


class VersionedTable(VersionStore):
    """A version store of Parquet tables that share one ``schema``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keep: int | None = None
    ):
        super().__init__(spark, folder, keep)
        self._schema = schema

    def store(self, version_number: int, data: DataFrame | list[tuple]) -> DataFrame:
        """Publish a DataFrame or a small list of model rows, and return the stored table."""
        if isinstance(data, list):
            data = create_local_df(self._spark, data, self._schema).coalesce(1)
        return self.read(
            [Version(version_number, self.publish(version_number, data.write.parquet))]
        )

    def read(self, versions: Iterable[Version]) -> DataFrame:
        """Read the union of the given ``versions``."""
        paths = [version.path for version in versions]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read_newest(
        self, n_versions: int | None = 1, before: float = math.inf
    ) -> DataFrame:
        """Read the latest ``n_versions`` numbered below ``before``, or all of them if ``n_versions`` is None."""
        return self.read(islice(self.newest_first(before), n_versions))
