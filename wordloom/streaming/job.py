"""Shared support for streaming jobs: exactly-once batch processing and event deduplication.

These jobs accept arbitrarily late data, so a watermark could never evict their state. State is
therefore persisted in tables rather than in the executors' state store, and each batch writes
only its changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom import filesystem
from wordloom.scaling.ordering import get_value_range
from wordloom.scaling.scratch import materialize, scratch_scope
from wordloom.sources.versioned import MergeRule, Version, VersionedStore, appended

_DELIVERED_KEYS_TABLE = "delivered"


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to the tables of a versioned store.

    A batch's changes and ID are committed atomically, so a batch that Spark replays after a failure
    is either skipped or applied for the first time. The checkpoint is kept in the store's folder.
    To resume, recreate the job with that folder and start it on the same source.
    """

    tables: ClassVar[Mapping[str, MergeRule]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = VersionedStore(
            spark, folder, {**self.tables, _DELIVERED_KEYS_TABLE: appended}
        )

    @abstractmethod
    def update(self, batch: DataFrame, version: Version) -> None:
        """Write one batch's changes to an uncommitted version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        checkpoint = filesystem.join(self.store.folder, "checkpoint")
        writer = stream.writeStream.foreachBatch(self.process_batch)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed."""
        if batch_id <= self.store.current().properties.get("batch_id", -1):
            return
        with scratch_scope(self.spark), self.store.next_version() as version:
            self.update(batch, version)
            version.properties["batch_id"] = batch_id


def deduplicate_deliveries(
    batch: DataFrame, version: Version, key_col: str, event_time_col: str
) -> DataFrame:
    """Return distinct rows whose ``key_col`` was not in an earlier batch, and record their keys.

    Redelivered events are exact duplicates, so only stored keys within the batch's event-time
    range are read. Files outside that range are skipped.
    """
    new_events = batch.distinct()
    if version.has(_DELIVERED_KEYS_TABLE):
        min_time, max_time = get_time_range_micros(batch, event_time_col)
        seen_keys = version.read(_DELIVERED_KEYS_TABLE).where(
            F.col(event_time_col).between(min_time, max_time)
        )
        new_events = new_events.join(seen_keys.select(key_col), key_col, "left_anti")
    new_events = materialize(new_events)
    version.write(
        _DELIVERED_KEYS_TABLE,
        new_events.select(key_col, F.unix_micros(event_time_col).alias(event_time_col)),
    )
    return new_events


def get_time_range_micros(
    df: DataFrame, timestamp_col: Column | str
) -> tuple[int, int]:
    """Return the minimum and maximum of ``timestamp_col`` in epoch microseconds.

    State uses the same format because Parquet has no statistics for Spark's default timestamps.
    """
    return get_value_range(
        df.select(F.unix_micros(timestamp_col).alias("micros")), "micros"
    )
