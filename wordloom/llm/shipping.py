"""Model broadcasting, Arrow batch sizing and partition sizing for Python workers."""

from __future__ import annotations

import math
import pickle
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from wordloom.scaling.joins import get_shuffle_partitions

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
TASK_BYTES = 128 << 20

Model = TypeVar("Model")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless already configured. Does not affect results.

    The default batch is 10,000 documents, and each task holds several copies of it in off-heap
    memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def num_partitions_for_groups(
    spark: SparkSession, n_groups: int, group_bytes: int
) -> int:
    """Return the partition count for groups that workers process one at a time.

    Groups are kept small to fit in worker memory. One task per group would mean millions of tasks
    on a large corpus, so once the cluster is saturated they share tasks of about ``TASK_BYTES``.
    """
    target_parallelism = max(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return min(
        n_groups,
        max(target_parallelism, math.ceil(n_groups * group_bytes / TASK_BYTES)),
    )


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast ``model`` with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
