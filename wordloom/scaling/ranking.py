"""Top-k rows per group, without shuffling an entire group to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.weights import rounded_score
from wordloom.scaling.joins import Columns, to_column_list, get_shuffle_partitions

_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    by: Columns,
    score_col: str,
    tiebreak_col: str,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in column ``name``.

    Rows are ordered by ``score_col`` rounded to six decimals, descending, and then by
    ``tiebreak_col``, which must be unique within a group.

    Spark's window group limit reduces each partition to ``k`` rows per group before the shuffle.
    That optimization does not apply to a large ``k``, so a partial top-k over salted subgroups is
    computed first instead.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark, keys = df.sparkSession, to_column_list(by)
    order_by = [rounded_score(score_col).desc(), F.col(tiebreak_col)]

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, rank).where(F.col(name) <= k)

    if k >= int(spark.conf.get(_GROUP_LIMIT_KEY)):
        df = limit_per_group(
            df,
            *keys,
            F.pmod(F.xxhash64(tiebreak_col), F.lit(get_shuffle_partitions(spark))),
        )
    return limit_per_group(df, *keys)
