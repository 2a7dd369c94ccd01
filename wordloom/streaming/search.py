"""Streaming search: match incoming requests against an index, or documents against queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.changes import count_version_terms, get_document_versions
from wordloom.operators.search import lookup_postings, extract_query_terms
from wordloom.operators.top_matches import DistinctQueries, search_top_k
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize
from wordloom.sources.versioned import Version, appended
from wordloom.streaming.job import StreamJob, deduplicate_deliveries


class QueryAnswers(StreamJob):
    """Finds the top document in a stored index for each ``(query_id, asked_at, text)`` request."""

    tables = {"answers": appended}

    def __init__(self, spark: SparkSession, folder: str, index: DataFrame):
        super().__init__(spark, folder)
        self.index = index

    def update(self, batch: DataFrame, version: Version) -> None:
        requests = batch.select("query_id", "asked_at", "text")
        queries = DistinctQueries(
            deduplicate_deliveries(requests, version, "query_id", "asked_at")
        )
        postings = materialize(lookup_postings(self.index, queries.terms))
        top_matches = queries.for_each_request(
            search_top_k(postings, queries.terms, k=1), "left"
        )
        version.write("answers", top_matches.select("request_id", "doc_id", "score"))

    def result(self) -> DataFrame:
        """Return ``(request_id, doc_id, score)`` per request; the last two are null if no match."""
        return self.store.current().read("answers")


class QueryAlerts(StreamJob):
    """Emits an alert when a document version in a change stream contains all of a query's terms."""

    tables = {"alerts": appended}

    def __init__(self, spark: SparkSession, folder: str, queries: DataFrame):
        super().__init__(spark, folder)
        n_terms = F.count("*").over(Window.partitionBy("query_id"))
        self._terms = materialize(
            extract_query_terms(queries).withColumn("n_terms", n_terms)
        )

    def update(self, batch: DataFrame, version: Version) -> None:
        new_doc_versions = deduplicate_deliveries(
            get_document_versions(batch), version, "change_id", "changed_at"
        )
        counts = count_version_terms(new_doc_versions)
        matches = skew_join(
            counts,
            self._terms,
            "term",
            spread_by="change_id",
            spread_right_by="query_id",
        )
        alerts = (
            matches.groupBy("change_id", "query_id", "doc_id", "changed_at", "n_terms")
            .agg(F.count("*").alias("n_found"), F.sum("n").alias("n_hits"))
            .where(F.col("n_found") == F.col("n_terms"))
        )
        version.write("alerts", alerts.drop("n_terms", "n_found"))

    def result(self) -> DataFrame:
        """Return alerts as ``(change_id, query_id, doc_id, changed_at, n_hits)``.

        ``n_hits`` is the total number of occurrences of the query's terms in the document version.
        """
        return self.store.current().read("alerts")
