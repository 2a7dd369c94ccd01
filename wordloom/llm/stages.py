"""Run pipeline stages with checkpoints, so a retry resumes after the last completed stage."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem
from wordloom.llm.tables import read_parquet
from wordloom.scaling.scratch import scratch_scope

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, source_path: str, stages: Sequence[Stage], folder: str
) -> DataFrame:
    """Run named stages on the Parquet table at ``source_path``, checkpointing each in ``folder``.

    A stage is complete once it has a JSON marker recording its output path and its input and output
    row counts. Completed stages are skipped, so the source data must not change between attempts.
    Checkpoints from a different input path or different stages raise ``ValueError``.
    Each attempt writes to a unique path, so partial output from a failed attempt is never read.
    """
    input_path = filesystem.qualify_path(spark, source_path)
    for stage_number, (name, transform) in enumerate(stages, 1):
        prefix = filesystem.join(
            filesystem.qualify_path(spark, folder), f"stage-{stage_number}"
        )
        marker = filesystem.read_marker(spark, f"{prefix}.json")
        if marker is None:
            marker = {
                "stage": name,
                "input": input_path,
                "output": f"{prefix}-{uuid.uuid4().hex}",
            }
            marker |= _run_and_write_stage(
                spark, transform, input_path, marker["output"]
            )
            filesystem.write_marker(spark, f"{prefix}.json", marker)
        elif (marker["stage"], marker["input"]) != (name, input_path):
            raise ValueError(
                f"{folder} holds stage {marker['stage']} of {marker['input']}"
            )
        _log.info("%(stage)s: %(rows_in)d rows in, %(rows_out)d out", marker)
        input_path = marker["output"]
    return read_parquet(spark, input_path)


def _run_and_write_stage(
    spark: SparkSession,
    transform: Callable[[DataFrame], DataFrame],
    input_path: str,
    output_path: str,
) -> dict[str, int]:
    input_df = read_parquet(spark, input_path)
    with scratch_scope(spark):
        transform(input_df).write.parquet(output_path)
    return {
        "rows_in": input_df.count(),
        "rows_out": read_parquet(spark, output_path).count(),
    }
