"""Build an index of all document versions and run point-in-time searches against it.

Timestamps are in microseconds. A version is valid over the interval ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.weights import idf, log_tf
from wordloom.operators.changes import PUT, REMOVE, count_version_terms
from wordloom.operators.search import top_k_per_query, match_terms, lookup_postings
from wordloom.operators.shard_search import best_in_shards
from wordloom.operators.weights import doc_word_count
from wordloom.scaling.joins import skew_join, num_partitions_for
from wordloom.scaling.ordering import MIN, aggregate_preceding, get_value_range
from wordloom.scaling.periods import (
    BUCKET_COLUMNS,
    VALID_AT_INSTANT,
    bucket_for_range_join,
)
from wordloom.scaling.scratch import materialize, measure_table_size

MIN_TIMESTAMP = -(2**62)
MAX_TIMESTAMP = 2**62
# Sentinel term added to every version. It never occurs in text, so its document frequency equals
# the number of documents.
ANY_DOCUMENT = ""

_COLUMNS = ("term", "doc_id", "n", "valid_from", "valid_to")
# A version is short-lived if at most about this many requests arrive while it is valid.
_REQUESTS_PER_SHORT_INTERVAL = 256
_NUM_RATE_BUCKETS = 16
_TERMS_PER_PERIOD = 250_000


def build_versioned_index(
    documents: DataFrame, corpus: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build ``(term, doc_id, n, valid_from, valid_to)`` from an initial corpus and its change feed.

    The index stores counts rather than weights, because every change affects the weights of all
    documents. If changes to a document share a timestamp, the highest ``change_id`` wins.
    """
    deduplicated = materialize(
        changes.where(F.col("action").isin(PUT, REMOVE))
        .groupBy("doc_id", F.unix_micros("changed_at").alias("valid_from"))
        .agg(F.max_by(F.struct("action", "text"), "change_id").alias("change"))
        .select("doc_id", "valid_from", "change.*")
    )
    change_times = deduplicated.select(
        "doc_id", "valid_from", (-F.col("valid_from")).alias("back")
    )
    bounds = get_value_range(change_times, "back")
    intervals = aggregate_preceding(
        change_times, "doc_id", "back", "valid_from", MIN, "valid_to", bounds
    )
    puts = deduplicated.where(F.col("action") == PUT).join(
        intervals, ["doc_id", "valid_from"]
    )
    puts = materialize(puts.select("doc_id", "valid_from", "valid_to", "text"))

    def add_sentinel_term(counts: DataFrame, versions: DataFrame) -> DataFrame:
        sentinel_rows = versions.withColumns(
            {"term": F.lit(ANY_DOCUMENT), "n": F.lit(1)}
        )
        return counts.unionByName(sentinel_rows)

    end_times = materialize(
        change_times.groupBy("doc_id").agg(F.min("valid_from").alias("valid_to"))
    )
    counts = doc_word_count(corpus, together=True)
    initial = materialize(add_sentinel_term(counts, documents.select("doc_id")))
    initial = skew_join(initial, end_times, "doc_id", "left", spread_by="term")
    updates = add_sentinel_term(count_version_terms(puts), puts.drop("text"))
    versions = updates.unionByName(
        initial.withColumn("valid_from", F.lit(MIN_TIMESTAMP))
    )
    return versions.withColumn(
        "valid_to", F.coalesce("valid_to", F.lit(MAX_TIMESTAMP))
    ).select(*_COLUMNS)


def search_as_of(index: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, doc_id, score, rank)`` for each request's top ``k`` as of ``asked_at``.

    Point-in-time document frequencies come from running totals of version starts and ends.
    Long-lived versions match a large share of the requests, so they are ranked within shards
    without producing a row per match. Short-lived versions use a bucketed range join, so a request
    only joins to versions near its timestamp, regardless of how many versions a document has.
    """
    request_terms = materialize(
        requests.dropna(subset="asked_at").select(
            "query_id",
            F.unix_micros("asked_at").alias("instant"),
            F.explode(
                F.array_append(text.extract_distinct_terms("text"), ANY_DOCUMENT)
            ).alias("term"),
        )
    )
    min_ts, max_ts = get_value_range(request_terms, "instant")
    overlapping = index.where(
        (F.col("valid_from") <= max_ts) & (F.col("valid_to") > min_ts)
    )
    postings = materialize(lookup_postings(overlapping, request_terms))
    doc_freqs = materialize(
        _with_doc_frequency_as_of(request_terms, postings, min_ts, max_ts)
    )
    is_sentinel = F.col("term") == ANY_DOCUMENT
    corpus_sizes = doc_freqs.where(is_sentinel).select(
        "query_id", F.col("df").alias("n_docs")
    )
    terms = doc_freqs.where(~is_sentinel & (F.col("df") > 0)).join(
        corpus_sizes, "query_id"
    )
    query_weight = idf(F.col("df"), F.col("n_docs")).alias("query_weight")
    terms = materialize(terms.select("query_id", "instant", "term", query_weight))

    weighted = (
        postings.where(~is_sentinel).withColumn("weight", log_tf(F.col("n"))).drop("n")
    )
    is_short_lived = F.col("valid_to") <= F.col(
        "valid_from"
    ) + _estimate_short_interval(request_terms.where(is_sentinel))
    long_lived_hits = best_in_shards(weighted.where(~is_short_lived), terms, k)
    versions, probes = bucket_for_range_join(
        materialize(weighted.where(is_short_lived)), terms, "term"
    )
    short_lived_hits = (
        match_terms(versions, probes, also_on=BUCKET_COLUMNS)
        .where(VALID_AT_INSTANT)
        .groupBy("query_id", "doc_id")
        .agg(F.expr("sum(weight * query_weight) AS score"))
    )
    return top_k_per_query(
        short_lived_hits.unionByName(long_lived_hits.drop("rank")), k
    )


def _estimate_short_interval(requests: DataFrame) -> int:
    """Estimate how long ``_REQUESTS_PER_SHORT_INTERVAL`` requests take to arrive at peak rate."""
    quantiles = [i / _NUM_RATE_BUCKETS for i in range(_NUM_RATE_BUCKETS + 1)]
    n_requests, bounds = requests.agg(
        F.count("*"), F.percentile_approx("instant", quantiles)
    ).first()
    if not n_requests:
        return 0
    min_bucket_width = min(end - start for start, end in zip(bounds, bounds[1:]))
    return min(
        bounds[-1] - bounds[0],
        min_bucket_width
        * _NUM_RATE_BUCKETS
        * _REQUESTS_PER_SHORT_INTERVAL
        // n_requests,
    )


def _with_doc_frequency_as_of(
    request_terms: DataFrame, postings: DataFrame, min_ts: int, max_ts: int
) -> DataFrame:
    """Add ``df``, the number of versions that contain ``term`` and are valid at ``instant``.

    Each ``instant`` must be between ``min_ts`` and ``max_ts``. Running totals are partitioned by
    time period so that the history of a common term is spread across tasks.
    """
    spark = request_terms.sparkSession
    n_terms = measure_table_size(request_terms).rows
    # Collapse the events up to the first request into a baseline, and ignore those after the last.
    baseline = postings.where(F.col("valid_from") <= min_ts).groupBy("term")
    baseline = baseline.agg(
        F.lit(min_ts).cast("long").alias("instant"), F.count("*").alias("step")
    )
    deltas = postings.selectExpr(
        "term", "stack(2, valid_from, 1, valid_to, -1) AS (instant, step)"
    )
    deltas = deltas.where(F.col("instant").between(min_ts + 1, max_ts))
    events = request_terms.withColumn("step", F.lit(0))
    events = events.unionByName(baseline.union(deltas), allowMissingColumns=True)
    period_length = (max_ts - min_ts) // num_partitions_for(
        spark, n_terms, _TERMS_PER_PERIOD
    ) + 1
    events = events.withColumn(
        "period", F.expr(f"(instant - {min_ts}L) div {period_length}L")
    )

    period_totals = events.groupBy("term", "period").agg(F.sum("step").alias("step"))
    prior_total = F.sum("step").over(
        Window.partitionBy("term").orderBy("period")
    ) - F.col("step")
    period_offsets = period_totals.select(
        "term", "period", prior_total.alias("carried")
    )
    running_total = F.sum("step").over(
        Window.partitionBy("term", "period").orderBy("instant")
    )
    return (
        events.repartition(
            num_partitions_for(spark, n_terms + deltas.count()), "term", "period"
        )
        .withColumn("so_far", running_total)
        .where(F.col("step") == 0)
        .join(period_offsets, ["term", "period"])
        .select(*request_terms.columns, F.expr("carried + so_far AS df"))
    )
