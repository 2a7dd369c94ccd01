"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A table written there is computed once however often it is read, survives the loss of any executor,
and has a known size, which is what decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wordloom import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark stores every field in a word of this many bytes, followed by any variable-length content.
_WORD_BYTES = 8
# Per-row overhead of a hash table entry, in addition to the row's fields.
_ROW_OVERHEAD_BYTES = 24
_METRICS_WAIT_SECONDS = 5
_BYTES_PER_TASK = 8 << 20


class TableSize(NamedTuple):
    """A table's row count and estimated uncompressed size in memory."""

    rows: int
    bytes: int


_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_max_tasks: ContextVar[int | None] = ContextVar("max_tasks", default=None)
_size_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def materialize(table: DataFrame, **options: int | str) -> DataFrame:
    """Write ``table`` to scratch storage with the given writer ``options`` and read it back."""
    if table in _size_observations:
        return table
    return _write_and_reload(
        table, new_scratch_path(table.sparkSession, "table"), **options
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build()``, then delete the scratch tables ``build`` created."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def measure_table_size(table: DataFrame) -> TableSize:
    """Return a table's size from the metrics observed by ``materialize``, or else from one scan."""
    if table in _size_observations and _has_arrived(_size_observations[table]):
        return TableSize(**_size_observations[table].get)
    return TableSize(*table.agg(*_size_metrics(table)).first())


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression for the estimated in-memory size of each row of ``table``."""
    field_sizes = [
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    ]
    return F.expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes]))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, valid until the current scope (or else the application) ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return filesystem.join(folder, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use this around work that persists its own result, such as a job or a streaming micro-batch.
    """
    folder = filesystem.TemporaryFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def sized_like(table: DataFrame) -> Iterator[None]:
    """Coalesce tables materialized in the block to a partition count based on ``table``'s size.

    The shuffle partition count is tuned for a full corpus. Use this when running many steps on a
    small subset, where each step would otherwise write one tiny file per partition unless Spark
    coalesces them.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    token = _max_tasks.set(
        max(cores, measure_table_size(table).bytes // _BYTES_PER_TASK)
    )
    try:
        yield
    finally:
        _max_tasks.reset(token)


def is_partition_coalescing_enabled() -> bool:
    """Return whether multiple partitions may be coalesced into one task, as in ``sized_like``."""
    return _max_tasks.get() is not None


def _write_and_reload(table: DataFrame, path: str, **options: int | str) -> DataFrame:
    if max_tasks := _max_tasks.get():
        table = table.coalesce(max_tasks)
    observation = Observation()
    table.observe(observation, *_size_metrics(table)).write.options(**options).parquet(
        path
    )
    materialized = table.sparkSession.read.schema(table.schema).parquet(
        filesystem.escape_glob(path)
    )
    _size_observations[materialized] = observation
    return materialized


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = filesystem.TemporaryFolder(spark, root).path
    return _application_folders[key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _has_arrived(observation: Observation) -> bool:
    """Poll for metrics with a timeout; ``get`` would hang if a busy listener queue dropped them."""
    future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_WAIT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return False
        time.sleep(0.002)
    return True


def _size_metrics(table: DataFrame) -> list[Column]:
    total_bytes = F.coalesce(F.sum(estimate_row_bytes(table)), F.lit(0))
    return [F.count("*").alias("rows"), total_bytes.alias("bytes")]


def _estimate_bytes_sql(value_sql: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(kind, ArrayType) and _is_fixed_width(kind.elementType):
        size_sql = f"{_WORD_BYTES}L * array_size({value_sql})"
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        size_sql = f"2L * octet_length(cast({value_sql} AS string))"
    else:
        return str(_WORD_BYTES)
    return f"{2 * _WORD_BYTES} + coalesce({size_sql}, 0)"


def _is_fixed_width(kind: DataType) -> bool:
    return not isinstance(
        kind, (StringType, BinaryType, ArrayType, MapType, StructType)
    )
