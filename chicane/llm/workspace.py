"""Intermediate tables in the shared scratch directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from chicane.scratch import scratch_path

COMPRESSION = "zstd"
LOW_FOOTPRINT_SETTINGS = {
    # Delete a query's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python keeps several copies in memory, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, LOW_FOOTPRINT_SETTINGS):
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize_output(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as a scratch table. It is not cleaned up, because returned DataFrames still read from it."""
    return _write(df, scratch_path(df.sparkSession, label), partition_by)


class Workspace:
    """A temporary directory for one step's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "work")
        self._numbers = count()

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` in the workspace and read it back."""
        return _write(df, self.new_path(), partition_by)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        sc = self._spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
