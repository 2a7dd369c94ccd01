"""Search usage analytics over a stream of ``(query_id, user_id, asked_at, text)`` requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.dates import time_bucket, utc_date
from wordloom.operators.search import extract_query_terms
from wordloom.operators.search_log import extract_request_terms
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize
from wordloom.sources.versioned import Version, sum_by_key
from wordloom.streaming.job import (
    StreamJob,
    deduplicate_deliveries,
    get_time_range_micros,
)

_SESSION_KEY = ("user_id", "first", "last")
_SESSION_TOTALS_MERGE_RULE = sum_by_key(_SESSION_KEY, ["n_requests", "n_unanswered"])


class TrendingTerms(StreamJob):
    """Counts requests per UTC day and term. Late requests count toward their event date."""

    tables = {"daily_counts": sum_by_key(["day", "term"], ["n_requests"])}

    def update(self, batch: DataFrame, version: Version) -> None:
        requests = batch.select("query_id", "asked_at", "text")
        query_terms = deduplicate_deliveries(
            requests, version, "query_id", "asked_at"
        ).select(
            utc_date("asked_at").alias("day"),
            F.explode(text.extract_distinct_terms("text")).alias("term"),
        )
        counts = query_terms.groupBy("day", "term").agg(
            F.count("*").alias("n_requests")
        )
        version.write("daily_counts", counts)

    def result(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` terms per day as ``(day, rank, term, n_requests, n_previous)``.

        ``n_previous`` is the term's request count on the previous day.
        """
        daily_counts = self.store.current().read("daily_counts")
        previous_counts = daily_counts.select(
            F.date_add("day", 1).alias("day"),
            "term",
            F.col("n_requests").alias("n_previous"),
        )
        top_terms = top_k(daily_counts, "day", "n_requests", "term", k)
        trends = top_terms.join(previous_counts, ["day", "term"], "left").fillna(
            0, ["n_previous"]
        )
        return trends.select("day", "rank", "term", "n_requests", "n_previous")


class SearchSessions(StreamJob):
    """Sessionizes each user's requests. A session ends after more than ``gap`` of inactivity.

    A late request may extend a session or merge two sessions. ``vocabulary`` has one row per
    indexed ``term``; a request with no indexed terms counts as unanswered. Anonymous requests are
    excluded.
    """

    tables = {"sessions": _SESSION_TOTALS_MERGE_RULE}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vocabulary: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.vocabulary = vocabulary
        self._gap = gap // timedelta(microseconds=1)

    def update(self, batch: DataFrame, version: Version) -> None:
        user_requests = batch.select("query_id", "user_id", "asked_at", "text").dropna(
            subset="user_id"
        )
        requests = deduplicate_deliveries(
            user_requests, version, "query_id", "asked_at"
        )
        intervals = self._bursts(requests)
        if not version.has("sessions"):
            version.write("sessions", self._connect(intervals))
            return
        candidate_sessions = materialize(self._sessions_near(version, requests))
        retractions = candidate_sessions.select(
            *_SESSION_KEY, -F.col("n_requests"), -F.col("n_unanswered")
        )
        merged_sessions = self._connect(intervals.unionByName(candidate_sessions))
        version.write(
            "sessions",
            _SESSION_TOTALS_MERGE_RULE(materialize(merged_sessions.union(retractions))),
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones.

        The columns are ``(user_id, started_at, ended_at, n_requests, n_unanswered)``.
        """
        sessions = self.store.current().read("sessions")
        return sessions.select(
            "user_id",
            F.timestamp_micros("first").alias("started_at"),
            F.timestamp_micros("last").alias("ended_at"),
            "n_requests",
            "n_unanswered",
        )

    def _bursts(self, requests: DataFrame) -> DataFrame:
        """Pre-aggregate requests into one activity interval per user and time bucket.

        Buckets are ``gap`` wide, so a user's requests in one bucket always share a session. This
        bounds the rows per user by elapsed time, no matter how many requests a bot sends.
        """
        query_terms = extract_query_terms(requests)
        known_terms = skew_join(
            self.vocabulary, query_terms, "term", "left_semi", spread_by=()
        )
        by_request = extract_request_terms(requests, known_terms).groupBy(
            "query_id", "user_id", "asked_at"
        )
        return (
            by_request.agg(F.bool_or("is_known").alias("is_answered"))
            .groupBy("user_id", time_bucket("asked_at", self._gap).alias("slot"))
            .agg(
                F.unix_micros(F.min("asked_at")).alias("first"),
                F.unix_micros(F.max("asked_at")).alias("last"),
                F.count("*").alias("n_requests"),
                F.count_if(~F.col("is_answered")).alias("n_unanswered"),
            )
            .drop("slot")
        )

    def _sessions_near(self, version: Version, requests: DataFrame) -> DataFrame:
        """Return the stored sessions that ``requests`` could affect."""
        min_time, max_time = get_time_range_micros(requests, "asked_at")
        in_time_range = (F.col("last") >= min_time - self._gap) & (
            F.col("first") <= max_time + self._gap
        )
        users = requests.select("user_id").distinct()

        def filter_sessions(sessions: DataFrame) -> DataFrame:
            sessions_in_range = sessions.where(in_time_range)
            return skew_join(
                sessions_in_range, users, "user_id", "left_semi", spread_by="first"
            )

        return version.read("sessions", filter_sessions)

    def _connect(self, intervals: DataFrame) -> DataFrame:
        """Merge each user's activity intervals that are at most ``gap`` apart into sessions."""
        user_window = Window.partitionBy("user_id").orderBy("first", "last")
        max_previous_end = F.max("last").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn("opens", F.col("first") - max_previous_end > self._gap)
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_unanswered").alias("n_unanswered"),
            )
            .drop("session")
        )
