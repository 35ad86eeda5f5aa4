"""Message topics backed by Kafka or by a folder of Parquet files.

Subscribers get the ``tables.TOPIC_MESSAGES`` schema from either backend.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.times import time_bucket
from chicane.scratch import materialize
from chicane.session import shuffle_width
from chicane.sources.folders import Folder
from chicane.tables import TOPIC_MESSAGES

MESSAGES_PER_FILE = 1_000_000
# Target message count per sort task when publishing, and per core in a micro-batch when subscribing.
MESSAGES_PER_TASK = 500_000


class Topics(Protocol):
    def publish(self, df: DataFrame, payload: Column, then_by: Sequence[str]) -> None:
        """Publish each row's ``payload`` to its ``topic``, ordered by ``received_at`` and ``then_by``."""

    def subscribe(self, *names: str) -> DataFrame:
        """Stream the named topics, or all topics if none are named, from the earliest message."""


def write_stream_files(
    df: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[Column | str]
) -> None:
    """Append rows to a folder so that a file stream reads them sorted by ``order_by``, after the existing rows.

    The rows are counted first so that the number of sort tasks grows with the input, rather than their size.
    ``columns`` are computed after the sort, which keeps wide values out of the shuffle. A file stream orders
    files by modification time, so they are written to a hidden staging folder and then moved in one at a time.
    """
    spark = df.sparkSession
    staging_dir = f"_staging/{uuid.uuid4().hex}"
    num_partitions = max(ceil(df.count() / MESSAGES_PER_TASK), shuffle_width(spark))
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df.select(*columns).write.option(
        "maxRecordsPerFile", MESSAGES_PER_FILE
    ).parquet(f"{path}/{staging_dir}")

    folder = Folder(spark, path)
    last_modified_ms = max(map(folder.modified, folder.names()[-1:]), default=0)
    staged_files = sorted(
        Folder(spark, f"{path}/{staging_dir}").names(), key=_file_sort_key
    )
    for file_index, name in enumerate(staged_files, len(folder.names())):
        # Wait so that this file gets a later modification time. The file system may have one-second resolution.
        time.sleep(
            max(
                (last_modified_ms + (1 if last_modified_ms % 1000 else 1000)) / 1000
                - time.time(),
                0,
            )
        )
        folder.touch(f"{staging_dir}/{name}")
        folder.move(
            f"{staging_dir}/{name}", published_name := f"{file_index:012d}.parquet"
        )
        last_modified_ms = folder.modified(published_name)


def _file_sort_key(name: str) -> tuple[int, int, str]:
    """Return a key that sorts ``part-<task>-<write>-c<file>`` numerically, even if a number exceeds its padding."""
    return int(name.split("-")[1]), len(name), name


def read_file_stream(
    spark: SparkSession, path: str, schema: str, batches: int = 1
) -> DataFrame:
    """Stream a folder of Parquet files, reading the existing files in about ``batches`` micro-batches or more.

    A large backlog is read in micro-batches of about ``MESSAGES_PER_TASK`` rows per core. This bounds the state
    that a batch can add to an executor, which holds the state of all its partitions at once, however many it has.
    """
    folder = Folder(spark, path)
    folder.create()
    num_files = len(folder.names())
    num_cores = min(shuffle_width(spark), spark.sparkContext.defaultParallelism)
    backlog_rows = spark.read.schema(schema).parquet(path).count() if num_files else 0
    max_batch_rows = num_cores * MESSAGES_PER_TASK
    reader = spark.readStream.schema(schema)
    if backlog_rows > batches * max_batch_rows:
        # Limit by bytes, because one log can mix large backfill files with small files from a live feed.
        return reader.option(
            "maxBytesPerTrigger", ceil(folder.size() * max_batch_rows / backlog_rows)
        ).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", ceil(num_files / batches) or num_cores
    ).parquet(path)


@dataclass(frozen=True)
class FolderTopics:
    """Stores all topics as one log of Parquet files in arrival order.

    The topics are interleaved, so a subscriber consumes them together. None lags behind, and joining them
    needs little state. ``batches`` is the target number of micro-batches for reading a backlog.
    """

    spark: SparkSession
    path: str
    batches: int = 2

    def publish(self, df: DataFrame, payload: Column, then_by: Sequence[str]) -> None:
        """Append rows to the log, keeping their ``message_id`` or assigning IDs after the log's highest.

        The ``then_by`` columns stay in the files, so the log can be queried without parsing its payloads.
        """
        has_message_id = "message_id" in df.columns
        message_id = (
            F.col("message_id")
            if has_message_id
            else F.monotonically_increasing_id() + self._next_id()
        )
        columns = [
            message_id.alias("message_id"),
            "topic",
            "received_at",
            payload.alias("payload"),
        ]
        extra_columns = [name for name in then_by if name not in TOPIC_MESSAGES.types]
        write_stream_files(
            df, self.path, ["received_at", *then_by], [*columns, *extra_columns]
        )

    def subscribe(self, *names: str) -> DataFrame:
        messages = read_file_stream(
            self.spark, self.path, TOPIC_MESSAGES.ddl, self.batches
        )
        return messages.filter(F.col("topic").isin(*names)) if names else messages

    def messages(self) -> DataFrame:
        """Return all published messages as a batch DataFrame."""
        return self.spark.read.parquet(self.path, mergeSchema=True)

    def _next_id(self) -> int:
        if not Folder(self.spark, self.path).names():
            return 0
        return (
            self.messages()
            .agg(F.coalesce(F.max("message_id") + 1, F.lit(0)))
            .collect()[0][0]
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector; ``options`` are passed to it.

    A subscriber reads at most ``batch_messages`` per micro-batch, or all available messages if it is None.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    step: timedelta = timedelta(seconds=30)
    pause_seconds: float = 0.0
    batch_messages: int | None = 10_000_000

    def publish(self, df: DataFrame, payload: Column, then_by: Sequence[str]) -> None:
        """Publish rows as a single backfill write, in which each task sends its own time range in order.

        With ``pause_seconds``, replay them for running subscribers instead, pausing after each ``step`` interval.
        """
        if not self.pause_seconds:
            self.send(to_kafka(df.sort("received_at", *then_by), payload))
            return
        order_by = ["step", "received_at", *then_by]
        bucketed_df = df.withColumn("step", time_bucket("received_at", self.step))
        outbox = materialize(
            bucketed_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
            "outbox",
        )
        for (step,) in outbox.select("step").distinct().sort("step").toLocalIterator():
            self.send(to_kafka(outbox.filter(F.col("step") == step), payload))
            time.sleep(self.pause_seconds)

    def send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self._options()).save()

    def subscribe(self, *names: str) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(names)} if names else {"subscribePattern": ".*"}
        )
        rate_limit = (
            {"maxOffsetsPerTrigger": self.batch_messages} if self.batch_messages else {}
        )
        options = {
            "startingOffsets": "earliest",
            **subscription,
            **rate_limit,
            **self._options(),
        }
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**options, includeHeaders=True)
            .load()
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka(df: DataFrame, payload: Column) -> DataFrame:
    """Convert rows to unkeyed Kafka records. A header carries ``received_at`` so replays are not marked late."""
    arrival_time = F.encode(F.unix_micros("received_at").cast("string"), "UTF-8")
    header = F.struct(F.lit("received_at").alias("key"), arrival_time.alias("value"))
    return df.select(
        "topic",
        F.encode(payload, "UTF-8").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from the offset and partition."""
    header_value = F.get(
        F.filter("headers", lambda header: header["key"] == "received_at"), 0
    )["value"]
    original_received_at = F.timestamp_micros(
        header_value.cast("string").try_cast("bigint")
    )
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        "topic",
        F.coalesce(original_received_at, "timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )
