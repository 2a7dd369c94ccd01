"""Statistics for planning an index that are much cheaper to compute than the index itself."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.weights import idf, log_tf
from wordloom.operators.tokens import extract_term_occurrences
from wordloom.scaling.joins import skew_join, get_shuffle_partitions
from wordloom.scaling.ordering import SUM, aggregate_preceding, with_row_number
from wordloom.scaling.scratch import materialize, measure_table_size

PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# A frequent-items sketch tracking m items has a count error of at most (this / m) * total count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_vocabulary_sizes(
    corpus: DataFrame, documents: DataFrame, group_col: str, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct terms for each group of ``documents`` and overall.

    The output is ``(is_total, group_col, n_occurrences, approx_terms)``. Distinct terms are counted
    with HyperLogLog sketches of ``2 ** precision`` registers (a standard error of 0.8% by default),
    so only sketches are shuffled, never terms.
    """
    groups = documents.select("doc_id", group_col)
    lines = skew_join(corpus, groups, "doc_id", spread_by="line_offset").select(
        group_col, "text"
    )
    # Add a null-text row per document so that groups without terms still appear in the output.
    rows = lines.unionByName(groups.select(group_col), allowMissingColumns=True)
    partial_sketches = (
        rows.select(group_col, F.explode_outer(text.terms("text")).alias("term"))
        .groupBy(group_col, _sketch_merge_bucket(corpus))
        .agg(
            F.count("term").alias("n"),
            F.hll_sketch_agg("term", precision).alias("sketch"),
        )
    )
    merge_aggs = [F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch")]
    per_group = materialize(partial_sketches.groupBy(group_col).agg(*merge_aggs))
    overall = (
        per_group.groupBy(_sketch_merge_bucket(corpus))
        .agg(*merge_aggs)
        .agg(*merge_aggs)
    )
    return (
        per_group.withColumn("is_total", F.lit(False))
        .unionByName(
            overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            group_col,
            F.coalesce("n", F.lit(0)).alias("n_occurrences"),
            F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("approx_terms"),
        )
    )


def estimate_frequent_terms(
    corpus: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Estimate which terms account for at least ``min_share`` of all occurrences.

    The output is ``(term, approx_occurrences, n_total)``. Counts come from a frequent-items sketch
    that never undercounts and overcounts by at most ``max_error * n_total``, so no frequent term is
    missed. Only sketches are shuffled.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("max_error must be positive and below half of min_share")
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_results = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        extract_term_occurrences(corpus)
        .groupBy(_sketch_merge_bucket(corpus))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
        )
    )
    # Group by a constant so empty partitions emit no sketch; Spark cannot serialize an empty one.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_terms_expr = f"inline(approx_top_k_estimate(sketch, {max_results}))"
    term_counts = merged.selectExpr(top_terms_expr, "n_total")
    frequent_terms = term_counts.where(F.col("count") >= min_share * F.col("n_total"))
    return frequent_terms.toDF("term", "approx_occurrences", "n_total")


def compute_weight_quantiles(
    counts: DataFrame, n_docs: int, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return nearest-rank percentiles of the index weights as ``(percent, weight, n_weights)``.

    A weight depends only on ``n`` and ``df``, so the distribution is derived from a histogram of
    those two, without weighting or sorting the postings. ``percents`` must be between 1 and 100.
    """
    by_count = counts.groupBy("term", "n").agg(F.count("*").alias("n_postings"))
    # A term with x occurrences has fewer than sqrt(2x) distinct counts, so this window is small.
    doc_freq = F.sum("n_postings").over(Window.partitionBy("term"))
    histogram = materialize(
        by_count.select(
            (log_tf(F.col("n")) * idf(doc_freq, n_docs)).alias("weight"), "n_postings"
        )
        .groupBy("weight")
        .agg(F.sum("n_postings").alias("n_postings"))
    )
    row_range = (0, measure_table_size(histogram).rows)
    ordered = with_row_number(histogram, ["weight"], "place")
    cumulative = aggregate_preceding(
        ordered, [], "place", "n_postings", SUM, "lighter", row_range
    ).select(
        "weight",
        "n_postings",
        F.coalesce("lighter", F.lit(0)).alias("lighter"),
        histogram.agg(F.sum("n_postings")).scalar().alias("n_weights"),
    )
    scaled_rank_in_bin = F.col("percent") * F.col("n_weights") - 100 * F.col("lighter")
    return (
        cumulative.withColumn("percent", F.explode(F.lit(list(percents))))
        .where(scaled_rank_in_bin.between(1, 100 * F.col("n_postings")))
        .select("percent", "weight", "n_weights")
    )


def estimate_hit_counts(
    postings: DataFrame, terms: DataFrame, precision: int = 12
) -> DataFrame:
    """Estimate the number of matching documents per query as ``(query_id, approx_hits)``.

    Queries without matches are omitted. Each term's documents are summarized in a HyperLogLog
    sketch (a standard error of 1.6% by default), so a query costs one sketch union regardless of
    the length of its posting lists.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("doc_id"), precision)
    sketches = materialize(postings.groupBy("term").agg(sketch.alias("sketch")))
    return (
        skew_join(terms, sketches, "term", spread_by="query_id")
        .groupBy("query_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_hits"))
    )


def _sketch_merge_bucket(table: DataFrame) -> Column:
    """Return a bucket key so that per-task sketches merge in two stages instead of in one task."""
    return (F.spark_partition_id() % get_shuffle_partitions(table.sparkSession)).alias(
        "lane"
    )
