"""Queries that evaluate ranking quality and compare rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import changes, evaluation
from wordloom.operators.search import top_k_per_query, extract_query_terms, score_terms
from wordloom.operators.weights import doc_word_count, with_tfidf
from wordloom.plans import sql
from wordloom.plans.common import select_with_file_name, build_saved_query_index
from wordloom.scaling.scratch import materialize
from wordloom.sources.warehouse import Warehouse

RANKING_QUALITY_SQL = f"""
WITH {sql.SAVED_SEARCHES},
relevant AS (
    SELECT query_id, file_name, max(grade) AS gain
    FROM judgments SEMI JOIN saved_queries USING (query_id) WHERE grade > 0 GROUP BY ALL
),
ideal AS (SELECT *, {sql.rank_expr("query_id", "gain", "file_name")} AS ideal_rank FROM relevant)
SELECT query_id, count(rank) / 10 AS precision_10, count(rank) / count(*) AS recall_10,
    coalesce(sum(gain / log2(rank + 1)), 0)
        / sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg_10
FROM ideal LEFT JOIN (FROM ranked WHERE rank <= 10) USING (query_id, file_name) GROUP BY ALL
"""


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10, recall@10 and NDCG@10 for saved queries with relevance judgments."""
    warehouse = Warehouse(spark, data_dir)
    hits = top_k_per_query(score_terms(*build_saved_query_index(warehouse)), 10)
    grades = evaluation.get_max_grades(warehouse.table("judgments"))
    metrics = evaluation.compute_ranking_metrics(hits, grades)
    saved_query_metrics = metrics.join(warehouse.saved_queries, "query_id", "left_semi")
    return saved_query_metrics.toDF("query_id", "precision_10", "recall_10", "ndcg_10")


DIVISION_IMPACT_SQL = f"""
WITH {sql.INDEX}, {sql.QUERY_TERMS},
scores AS (
    SELECT query_id, file_name, sum(tfidf) AS score, sum(tf * log10(1 + n_docs / df)) AS real_score
    FROM query_terms JOIN weights USING (term) GROUP BY ALL
)
SELECT query_id, file_name, score, {sql.rank_expr("query_id", "score", "file_name")} AS rank,
    real_score, {sql.rank_expr("query_id", "real_score", "file_name")} AS real_rank
FROM scores QUALIFY rank <= 10 OR real_rank <= 10
"""


def idf_division_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved query's top results under integer and floating-point IDF division."""
    warehouse = Warehouse(spark, data_dir)
    comparison = evaluation.compare_idf_division(
        *build_saved_query_index(warehouse), warehouse.n_docs
    )
    return select_with_file_name(
        comparison, "query_id", "file_name", "score", "rank", "real_score", "real_rank"
    )


RANKING_DRIFT_SQL = f"""
WITH {sql.CHANGED_CORPUS}, {sql.QUERY_TERMS},
earlier AS (
    WITH {sql.index(sql.LISTED_LINES)}, {sql.SCORES}
    SELECT query_id, file_name, rank AS old_rank FROM ranked WHERE rank <= 10
),
later AS (
    WITH {sql.index("new_lines", "new_files")}, {sql.SCORES}
    SELECT query_id, file_name, rank AS new_rank FROM ranked WHERE rank <= 10
)
FROM earlier FULL JOIN later USING (query_id, file_name)
"""


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved query's top 10 results before and after the pending file changes."""
    warehouse = Warehouse(spark, data_dir)
    query_terms = extract_query_terms(warehouse.saved_queries)
    latest_changes = materialize(
        changes.get_latest_changes(warehouse.table("file_changes"))
    )
    old_counts = materialize(
        doc_word_count(warehouse.listed_corpus, only_terms=query_terms)
    )
    new_counts = changes.apply_changes_to_counts(
        old_counts, latest_changes, only_terms=query_terms
    )
    new_n_docs = changes.apply_changes_to_documents(
        warehouse.files, latest_changes
    ).count()
    old_hits = top_k_per_query(
        score_terms(with_tfidf(old_counts, warehouse.n_docs), query_terms), 10
    )
    new_hits = top_k_per_query(
        score_terms(with_tfidf(new_counts, new_n_docs), query_terms), 10
    )
    return select_with_file_name(evaluation.compare_rankings(old_hits, new_hits), "*")
