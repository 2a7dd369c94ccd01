"""Test every built-in query that can be expressed in SQL against its reference SQL."""

import pytest

from tests.comparison import assert_matches_sql
from wordloom.plans import (
    archives,
    evaluation,
    indexing,
    search_log,
    searching,
    statistics,
)

SQL_BY_QUERY = {
    indexing.tokenize_lines: indexing.LINE_TOKENS_SQL,
    indexing.term_frequencies: indexing.TERM_FREQUENCIES_SQL,
    indexing.tfidf_index: indexing.TFIDF_INDEX_SQL,
    indexing.posting_lists: indexing.POSTING_LISTS_SQL,
    indexing.posting_blocks: indexing.POSTING_BLOCKS_SQL,
    indexing.champion_lists: indexing.CHAMPION_LISTS_SQL,
    indexing.positional_index: indexing.POSITIONAL_INDEX_SQL,
    indexing.position_blocks: indexing.POSITION_BLOCKS_SQL,
    indexing.word_pair_index: indexing.WORD_PAIR_INDEX_SQL,
    indexing.index_per_owner: indexing.OWNER_INDEXES_SQL,
    indexing.file_vectors: indexing.FILE_VECTORS_SQL,
    indexing.vector_blocks: indexing.VECTOR_BLOCKS_SQL,
    indexing.sorted_count_export: indexing.SORTED_COUNT_RECORDS_SQL,
    indexing.weight_new_files: indexing.VERSION_WEIGHTS_SQL,
    indexing.index_upsert: indexing.UPDATED_INDEX_SQL,
    indexing.posting_change_feed: indexing.POSTING_CHANGES_SQL,
    archives.import_index_records: archives.IMPORTED_INDEX_SQL,
    archives.audit_stored_index: archives.INDEX_AUDIT_SQL,
    archives.merge_collections: archives.MERGED_INDEX_SQL,
    archives.purge_stored_index: archives.PURGED_INDEX_SQL,
    archives.reconcile_stored_tf: archives.RECONCILED_FILES_SQL,
    archives.file_name_conflicts: archives.NAME_CONFLICTS_SQL,
    searching.keyword_search: searching.KEYWORD_SCORES_SQL,
    searching.matched_postings: searching.MATCHED_POSTINGS_SQL,
    searching.table_index_search: searching.DOCUMENT_SCORES_SQL,
    searching.search_batch_job: searching.BATCH_SCORES_SQL,
    searching.ranked_search: searching.TOP_TEN_SQL,
    searching.boolean_search: searching.BOOLEAN_SCORES_SQL,
    searching.prefix_search: searching.PREFIX_SCORES_SQL,
    searching.phrase_search: searching.PHRASE_HITS_SQL,
    searching.indexed_phrase_search: searching.PHRASE_HITS_SQL,
    searching.proximity_search: searching.SHORTEST_SPANS_SQL,
    searching.cosine_search: searching.COSINE_TOP_TEN_SQL,
    searching.bm25_search: searching.BM25_TOP_TEN_SQL,
    searching.feedback_search: searching.FEEDBACK_TOP_TEN_SQL,
    searching.search_facets: searching.FACET_COUNTS_SQL,
    searching.search_snippets: searching.SNIPPETS_SQL,
    searching.more_like_this: searching.SIMILAR_TO_BEST_HIT_SQL,
    searching.related_terms: searching.RELATED_TERMS_SQL,
    statistics.document_frequency: statistics.DOCUMENT_FREQUENCY_SQL,
    statistics.corpus_size: statistics.CORPUS_SIZE_SQL,
    statistics.inverse_document_frequency: statistics.INVERSE_DOCUMENT_FREQUENCY_SQL,
    statistics.term_dictionary: statistics.TERM_DICTIONARY_SQL,
    statistics.vocabulary_growth: statistics.VOCABULARY_GROWTH_SQL,
    statistics.file_keywords: statistics.FILE_KEYWORDS_SQL,
    statistics.owner_keywords: statistics.OWNER_KEYWORDS_SQL,
    statistics.approx_weight_quantiles: statistics.WEIGHT_QUANTILES_SQL,
    search_log.search_log_replay: search_log.FILE_EXPOSURE_SQL,
    search_log.unknown_query_terms: search_log.UNKNOWN_TERMS_SQL,
    search_log.spelling_suggestions: search_log.SPELLING_SUGGESTIONS_SQL,
    search_log.search_completions: search_log.COMPLETIONS_SQL,
    search_log.point_in_time_search: search_log.PAST_TOP_TEN_SQL,
    evaluation.search_quality: evaluation.RANKING_QUALITY_SQL,
    evaluation.idf_division_impact: evaluation.DIVISION_IMPACT_SQL,
    evaluation.ranking_drift: evaluation.RANKING_DRIFT_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_warehouse(spark, small_warehouse, query):
    assert_matches_sql(
        query(spark, small_warehouse), small_warehouse, SQL_BY_QUERY[query]
    )


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_warehouse, as_if_large, query
):
    assert_matches_sql(query(spark, odd_warehouse), odd_warehouse, SQL_BY_QUERY[query])
