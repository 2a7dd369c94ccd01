"""Query plans over the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import estimates, history, search_log, spelling
from wordloom.operators.tokens import extract_distinct_terms
from wordloom.operators.top_matches import DistinctQueries, search_top_k
from wordloom.operators.weights import build_index, doc_word_count, document_frequency
from wordloom.plans import sql
from wordloom.plans.common import select_with_file_name, write_and_reload
from wordloom.scaling.scratch import materialize
from wordloom.sources.tables import write_by_term
from wordloom.sources.warehouse import Warehouse

FILE_EXPOSURE_SQL = f"""
WITH {sql.LOGGED_SEARCHES}
SELECT file_name, count(*) FILTER (rank <= 10) AS n_shown, count(*) FILTER (rank = 1) AS n_first
FROM corpus_files LEFT JOIN ranked USING (file_name) GROUP BY ALL
"""


def search_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log and count how often each file ranks in the top 10 and ranks first."""
    warehouse = Warehouse(spark, data_dir)
    queries = DistinctQueries(warehouse.requests)
    index = build_index(warehouse.corpus, warehouse.n_docs, only_terms=queries.terms)
    return select_with_file_name(
        search_log.compute_exposure(index, queries, warehouse.files), "*"
    )


def approx_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 10 per request, with at least 90% of the optimal total score."""
    warehouse = Warehouse(spark, data_dir)
    queries = DistinctQueries(warehouse.requests)
    index = build_index(warehouse.corpus, warehouse.n_docs, only_terms=queries.terms)
    results = queries.for_each_request(
        search_top_k(index, queries.terms, min_quality=0.9)
    )
    return select_with_file_name(results, "request_id", "rank", "file_name", "score")


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of files matching each logged request, without scoring them."""
    warehouse = Warehouse(spark, data_dir)
    queries = DistinctQueries(warehouse.requests)
    postings = doc_word_count(warehouse.corpus, only_terms=queries.terms)
    hits = queries.for_each_request(
        estimates.estimate_hit_counts(postings, queries.terms), "left"
    )
    return hits.fillna(0, ["approx_hits"])


UNKNOWN_TERMS_SQL = f"""
WITH {sql.INDEX}, {sql.REQUEST_TERMS},
asked AS (
    SELECT *, count(df) OVER (PARTITION BY query_id) = 0 AS unanswered
    FROM query_terms LEFT JOIN frequencies USING (term) JOIN requests ON request_id = query_id
)
SELECT term, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (unanswered) AS n_unanswered, max(asked_at) AS last_asked_at
FROM asked WHERE df IS NULL GROUP BY ALL
"""


def unknown_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary query terms and count the zero-result searches containing them."""
    warehouse = Warehouse(spark, data_dir)
    return search_log.find_unknown_terms(
        warehouse.requests, extract_distinct_terms(warehouse.corpus)
    )


SPELLING_SUGGESTIONS_SQL = f"""
WITH {sql.INDEX}, {sql.REQUEST_TERMS},
missing AS (SELECT DISTINCT term AS word FROM query_terms ANTI JOIN frequencies USING (term)),
edits AS (
    SELECT word, unnest([
        word[:i - 1] || '?' || word[i + 1:],
        word[:i - 1] || '?' || word[i:],
        word[:i - 1] || word[i + 1:]
    ]) AS shape
    FROM (SELECT word, unnest(range(1, length(word) + 2)) AS i FROM missing)
),
shapes AS (
    SELECT term, df, unnest([term, term[:i - 1] || '?' || term[i + 1:]]) AS shape
    FROM (
        SELECT *, unnest(range(1, length(term) + 1)) AS i FROM frequencies
        WHERE length(term) <= (SELECT max(length(word)) + 1 FROM missing)
    )
),
candidates AS (SELECT DISTINCT word, term AS candidate, df FROM edits JOIN shapes USING (shape))
SELECT word AS term, count(candidate) AS n_candidates,
    first(candidate ORDER BY df DESC, candidate) AS suggestion, max(df) AS df
FROM missing LEFT JOIN candidates USING (word) GROUP BY ALL
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed term as a correction for each out-of-vocabulary query term."""
    warehouse = Warehouse(spark, data_dir)
    frequencies = document_frequency(doc_word_count(warehouse.corpus))
    return spelling.suggest_spellings(
        extract_distinct_terms(warehouse.table("search_log")), frequencies
    )


COMPLETIONS_SQL = f"""
WITH {sql.INDEX}, {sql.REQUEST_TERMS},
candidates AS (
    SELECT term, count(*) AS n_requests, df FROM query_terms JOIN frequencies USING (term)
    GROUP BY ALL
),
beginnings AS (SELECT *, term[:unnest(range(1, length(term) + 1))] AS prefix FROM candidates)
SELECT prefix,
    row_number() OVER (PARTITION BY prefix ORDER BY n_requests DESC, df DESC, term)::INT AS rank,
    term, n_requests, df
FROM beginnings QUALIFY rank <= 5
"""


def search_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an autocomplete table with the five most searched indexed terms per prefix."""
    warehouse = Warehouse(spark, data_dir)
    request_counts = materialize(search_log.count_requests_per_term(warehouse.requests))
    frequencies = document_frequency(
        doc_word_count(warehouse.corpus, only_terms=request_counts)
    )
    return write_and_reload(
        search_log.build_completions(request_counts, frequencies), output
    )


PAST_TOP_TEN_SQL = f"""
WITH {sql.REQUEST_TERMS},
events AS (
    SELECT file_name, epoch_us(changed_at) AS since, action = 'put' AS live, body FROM file_changes
    WHERE action IN ('put', 'remove')
    QUALIFY row_number() OVER (PARTITION BY file_name, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT file_name, {history.MIN_TIMESTAMP}, true, string_agg(line, ' ')
    FROM corpus_files LEFT JOIN corpus_lines USING (file_name) GROUP BY file_name
),
versions AS (
    SELECT *,
        lead(since, 1, {history.MAX_TIMESTAMP}) OVER (PARTITION BY file_name ORDER BY since) AS until
    FROM events QUALIFY live
),
counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT file_name, since, until, unnest({sql.terms("body")}) AS term FROM versions)
    GROUP BY ALL
),
moments AS (
    SELECT request_id AS query_id, epoch_us(asked_at) AS instant, count(*) AS n_docs
    FROM requests JOIN versions ON since <= epoch_us(asked_at) AND epoch_us(asked_at) < until
    GROUP BY ALL
),
matches AS (
    SELECT query_id, file_name,
        (1 + log10(n)) * log10(1 + n_docs // count(*) OVER (PARTITION BY query_id, term)) AS tfidf
    FROM moments JOIN query_terms USING (query_id) JOIN counts USING (term)
    WHERE since <= instant AND instant < until
),
scores AS (SELECT query_id AS request_id, file_name, sum(tfidf) AS score FROM matches GROUP BY ALL)
SELECT request_id, {sql.rank_expr("request_id", "score", "file_name")}::INT AS rank, file_name, score
FROM scores QUALIFY rank <= 10
"""


def point_in_time_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a versioned index and return each request's top 10 files as of its timestamp."""
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.table("file_changes")
    versions = history.build_versioned_index(
        warehouse.files, warehouse.listed_corpus, changes
    )
    results = history.search_as_of(
        write_and_reload(versions, output, write_by_term), warehouse.requests
    )
    return select_with_file_name(
        results, F.col("query_id").alias("request_id"), "rank", "file_name", "score"
    )
