"""Query plans for corpus and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.weights import idf
from wordloom.operators import centrality, estimates, keywords, vocabulary, weights
from wordloom.operators.weights import doc_word_count
from wordloom.plans import sql
from wordloom.plans.common import (
    select_with_file_name,
    write_and_reload,
    build_full_index,
)
from wordloom.sources.warehouse import Warehouse

DOCUMENT_FREQUENCY_SQL = f"""
WITH {sql.INDEX}
SELECT term, count(DISTINCT file_name) AS df, count(*) AS n_occurrences
FROM occurrences GROUP BY ALL
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and total occurrence count."""
    return vocabulary.term_statistics(doc_word_count(Warehouse(spark, data_dir).corpus))


CORPUS_SIZE_SQL = f"""
WITH {sql.INDEX}
SELECT (SELECT count(*) FROM corpus_files) AS n_docs,
    (SELECT count(*) FROM corpus_files ANTI JOIN corpus_lines USING (file_name)) AS n_empty,
    (SELECT count(*) FROM corpus_files ANTI JOIN counts USING (file_name)) AS n_without_terms,
    (SELECT count(*) FROM occurrences) AS n_occurrences,
    (SELECT count(*) FROM counts) AS n_postings,
    (SELECT count(*) FROM frequencies) AS n_terms
"""


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the document counts and the size of the resulting index."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.summarize_corpus(warehouse.files, warehouse.corpus)


INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
WITH {sql.INDEX}
SELECT term, df, log10(1 + n_docs // df) AS idf, log10(1 + n_docs / df) AS idf_real FROM frequencies
"""


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's IDF with both integer and floating-point division."""
    warehouse = Warehouse(spark, data_dir)
    idf_table = weights.inverse_document_frequency(
        doc_word_count(warehouse.corpus), warehouse.n_docs
    )
    return idf_table.withColumn(
        "idf_real", idf(F.col("df"), warehouse.n_docs, integer_division=False)
    )


TERM_DICTIONARY_SQL = f"""
WITH {sql.INDEX}
SELECT term, row_number() OVER (ORDER BY df DESC, term) - 1 AS term_id, df,
    log10(1 + n_docs // df) AS idf
FROM frequencies WHERE df >= 2 AND 2 * df <= n_docs
"""


def term_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a term ID dictionary, excluding terms in only one file or in over half the files."""
    warehouse = Warehouse(spark, data_dir)
    dictionary = vocabulary.term_dictionary(
        doc_word_count(warehouse.corpus), warehouse.n_docs
    )
    return write_and_reload(dictionary.select("term", "term_id", "df", "idf"), output)


VOCABULARY_GROWTH_SQL = f"""
WITH {sql.INDEX},
dated AS (
    SELECT file_name,
        date_trunc('month', make_timestamp(epoch_us(modified_at)))::DATE AS month_start
    FROM corpus_files
),
postings AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY term) AS is_new
    FROM dated LEFT JOIN counts USING (file_name)
),
monthly AS (
    SELECT month_start, count(DISTINCT file_name) AS n_files, count(term) AS n_postings,
        count(DISTINCT term) FILTER (is_new) AS n_new_terms
    FROM postings GROUP BY ALL
)
SELECT *, (sum(n_new_terms) OVER (ORDER BY month_start))::BIGINT AS n_terms_so_far FROM monthly
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth of the corpus, vocabulary and index."""
    warehouse = Warehouse(spark, data_dir)
    return vocabulary.vocabulary_growth(
        warehouse.files, doc_word_count(warehouse.corpus)
    )


FILE_KEYWORDS_SQL = f"""
WITH {sql.INDEX}
SELECT file_name, {sql.rank_expr("file_name", "tfidf", "term")}::INT AS rank, term, tfidf
FROM weights QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms per file by TF-IDF weight."""
    top_keywords = keywords.extract_document_keywords(
        build_full_index(Warehouse(spark, data_dir))
    )
    return select_with_file_name(top_keywords, "file_name", "rank", "term", "tfidf")


OWNER_KEYWORDS_SQL = f"""
WITH {sql.INDEX},
totals AS (
    SELECT owner_name, term, sum(tfidf) AS total_weight, count(*) AS n_files
    FROM weights JOIN corpus_files USING (file_name) GROUP BY ALL
)
SELECT owner_name, {sql.rank_expr("owner_name", "total_weight", "term")}::INT AS rank, term,
    total_weight, n_files
FROM totals QUALIFY rank <= 20
"""


def owner_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per owner by total TF-IDF weight."""
    warehouse = Warehouse(spark, data_dir)
    top_keywords = keywords.extract_group_keywords(
        build_full_index(warehouse), warehouse.files, "owner_name"
    )
    return top_keywords.select("owner_name", "rank", "term", "total_weight", "n_files")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per owner and across the whole corpus."""
    warehouse = Warehouse(spark, data_dir)
    return estimates.estimate_vocabulary_sizes(
        warehouse.corpus, warehouse.files, "owner_name"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates: terms estimated to make up at least 0.1% of all occurrences."""
    return estimates.estimate_frequent_terms(Warehouse(spark, data_dir).corpus)


WEIGHT_QUANTILES_SQL = f"""
WITH {sql.INDEX},
steps AS (
    SELECT DISTINCT tfidf, count(*) OVER (ORDER BY tfidf) AS reached, count(*) OVER () AS n_weights
    FROM weights
)
SELECT p AS percent, min(tfidf) AS approx_weight, n_weights
FROM (SELECT unnest({list(estimates.PERCENTS)}) AS p) JOIN steps ON 100 * reached >= p * n_weights
GROUP BY ALL
"""


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weight percentiles, for use in choosing an index pruning threshold."""
    warehouse = Warehouse(spark, data_dir)
    quantiles = estimates.compute_weight_quantiles(
        doc_word_count(warehouse.corpus), warehouse.n_docs
    )
    return quantiles.withColumnRenamed("weight", "approx_weight")


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's centrality in the word adjacency graph."""
    return centrality.term_centrality(Warehouse(spark, data_dir).corpus)
