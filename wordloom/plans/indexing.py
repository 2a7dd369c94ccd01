"""Queries that build indexes. Those that accept ``output`` overwrite the table in that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions.text import is_term
from wordloom.functions.weights import log_tf
from wordloom.jobs.live_index import LiveIndex
from wordloom.jobs.owner_indexes import OwnerIndexes
from wordloom.operators import changes, positions, postings, vectors, weights
from wordloom.operators.tokens import tokenize
from wordloom.plans import sql
from wordloom.plans.common import (
    select_with_file_name,
    write_and_reload,
    build_full_index,
)
from wordloom.scaling.scratch import new_scratch_path
from wordloom.sources.records import read_listing, write_term_table
from wordloom.sources.tables import write_by_term
from wordloom.sources.warehouse import Warehouse

LINE_TOKENS_SQL = f"""
SELECT file_name, line_offset, generate_subscripts(tokens, 1)::INT AS position,
    unnest(tokens) AS token, regexp_matches(unnest(tokens), '[a-z]') AS is_term
FROM (SELECT *, regexp_extract_all(lower(line), '{sql.TOKEN_PATTERN}') AS tokens FROM corpus_lines)
"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position in the line and an ``is_term`` flag."""
    tokens = tokenize(Warehouse(spark, data_dir).corpus).withColumnRenamed(
        "term", "token"
    )
    flagged_tokens = tokens.withColumn("is_term", is_term("token"))
    return select_with_file_name(
        flagged_tokens, "file_name", "line_offset", "position", "token", "is_term"
    )


TERM_FREQUENCIES_SQL = f"""
WITH {sql.INDEX}
SELECT term, file_name, n, 1 + ln(n) AS tf_ln, tf AS tf_log10 FROM weights
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts per file, with natural-log and base-10 term frequencies."""
    counts = weights.doc_word_count(Warehouse(spark, data_dir).corpus)
    tf_columns = [
        log_tf(F.col("n"), "e").alias("tf_ln"),
        log_tf(F.col("n"), 10).alias("tf_log10"),
    ]
    return select_with_file_name(counts, "term", "file_name", "n", *tf_columns)


TFIDF_INDEX_SQL = f"WITH {sql.INDEX} SELECT term, file_name, tfidf FROM weights"


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each file."""
    return select_with_file_name(
        build_full_index(Warehouse(spark, data_dir)), "term", "file_name", "tfidf"
    )


POSTING_LISTS_SQL = f"""
WITH {sql.INDEX}
SELECT term, df, list(struct_pack(file_name, tf) ORDER BY file_name) AS postings
FROM weights GROUP BY ALL
"""


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, with one list of ``(file_name, tf)`` postings per term."""
    tf = weights.term_frequency(Warehouse(spark, data_dir).corpus, base=10)
    return _rename_posting_fields(postings.inverted_index(tf))


_BLOCK_SIZE = 256
_POSITIONS_PER_BLOCK = 4096
_TERMS_PER_BLOCK = 512

POSTING_BLOCKS_SQL = f"""
WITH {sql.INDEX},
numbered AS (
    SELECT *, (rank() OVER (PARTITION BY term ORDER BY file_name) - 1) // {_BLOCK_SIZE} AS block
    FROM weights
)
SELECT term, block, list(struct_pack(file_name, tf) ORDER BY file_name) AS postings
FROM numbered GROUP BY ALL
"""


def posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in blocks of up to 256 postings to keep row size bounded."""
    tf = weights.term_frequency(Warehouse(spark, data_dir).corpus, base=10)
    return _rename_posting_fields(postings.build_posting_blocks(tf, _BLOCK_SIZE))


CHAMPION_LISTS_SQL = f"""
WITH {sql.INDEX}
SELECT term, {sql.rank_expr("term", "n", "file_name")}::INT AS rank, file_name, tfidf, df
FROM weights QUALIFY rank <= 20
"""


def champion_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each term's top 20 files by weight as a small first-tier index."""
    champions = postings.champion_lists(build_full_index(Warehouse(spark, data_dir)))
    table = write_and_reload(
        champions.select("term", "rank", "doc_id", "tfidf", "df"), output, write_by_term
    )
    return select_with_file_name(table, "*")


POSITIONAL_INDEX_SQL = f"""
WITH {sql.POSITIONS}
SELECT term, file_name, count(*) AS n, list(pos ORDER BY pos) AS positions
FROM positions GROUP BY ALL
"""


def positional_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index of term positions per file for phrase and proximity search."""
    occurrences = positions.compute_term_positions(Warehouse(spark, data_dir).corpus)
    blocks = write_and_reload(
        positions.build_position_blocks(occurrences).sortWithinPartitions("term"),
        output,
    )
    return select_with_file_name(positions.merge_position_blocks(blocks), "*")


POSITION_BLOCKS_SQL = f"""
WITH {sql.POSITIONS}
SELECT term, file_name, (pos - 1) // {_POSITIONS_PER_BLOCK} AS block,
    list(pos ORDER BY pos) AS positions
FROM positions GROUP BY ALL
"""


def position_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the positional index in blocks spanning 4,096 positions to keep row size bounded."""
    occurrences = positions.compute_term_positions(Warehouse(spark, data_dir).corpus)
    blocks = positions.build_position_blocks(occurrences, _POSITIONS_PER_BLOCK)
    return select_with_file_name(write_and_reload(blocks, output, write_by_term), "*")


WORD_PAIR_INDEX_SQL = f"""
WITH {sql.POSITIONS},
pairs AS (
    SELECT a.term || ' ' || b.term AS pair, file_name, count(*) AS n
    FROM line_terms a JOIN (SELECT * REPLACE (slot - 1 AS slot) FROM line_terms) b
    USING (file_name, line_offset, slot) GROUP BY ALL
)
SELECT *, (1 + log10(n))
    * log10(1 + (SELECT count(*) FROM corpus_files) // count(*) OVER (PARTITION BY pair)) AS tfidf
FROM pairs
"""


def word_pair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for bigrams, so that collocations get their own weights."""
    warehouse = Warehouse(spark, data_dir)
    index = weights.word_pair_index(warehouse.corpus, warehouse.n_docs)
    return select_with_file_name(
        index, F.col("term").alias("pair"), "file_name", "n", "tfidf"
    )


OWNER_INDEXES_SQL = f"""
WITH {sql.INDEX},
owned AS (SELECT *, count(*) OVER (PARTITION BY owner_name) AS n_owned FROM corpus_files)
SELECT owner_name, term, file_name,
    (1 + log10(n)) * log10(1 + n_owned // count(*) OVER (PARTITION BY owner_name, term)) AS tfidf
FROM counts JOIN owned USING (file_name)
"""


def index_per_owner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a separate index per owner, so that each can be read or overwritten independently."""
    warehouse = Warehouse(spark, data_dir)
    indexes = OwnerIndexes(spark, output or new_scratch_path(spark, "owner-indexes"))
    indexes.build_all(warehouse.files, warehouse.corpus)
    return select_with_file_name(indexes.read_all(), "*")


FILE_VECTORS_SQL = f"""
WITH {sql.INDEX},
entries AS (
    SELECT *, dense_rank() OVER (ORDER BY term) - 1 AS term_id,
        sqrt(sum(tfidf * tfidf) OVER (PARTITION BY file_name)) AS norm
    FROM weights
),
packed AS (
    SELECT file_name, max(norm) AS length, list(term_id ORDER BY term_id) AS ids,
        list(tfidf / norm ORDER BY term_id) AS scaled
    FROM entries WHERE norm > 0 GROUP BY ALL
)
SELECT file_name, coalesce(length, 0) AS norm, coalesce(ids, []) AS term_ids,
    coalesce(scaled, []) AS weights
FROM corpus_files LEFT JOIN packed USING (file_name)
"""


def file_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sparse unit vector per file to ``vectors`` and the term ID mapping to ``terms``."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "vectors")
    index = weights.build_index(warehouse.corpus, warehouse.n_docs)
    term_ids = write_and_reload(
        vectors.number_terms(index), filesystem.join(output, "terms")
    )
    doc_vectors = vectors.sparse_vectors(index, term_ids, warehouse.files)
    return select_with_file_name(
        write_and_reload(doc_vectors, filesystem.join(output, "vectors")), "*"
    )


VECTOR_BLOCKS_SQL = f"""
WITH {sql.INDEX},
entries AS (
    SELECT *, dense_rank() OVER (ORDER BY term) - 1 AS term_id, count(*) OVER own AS n_terms,
        sqrt(sum(tfidf * tfidf) OVER own) AS length
    FROM weights WINDOW own AS (PARTITION BY file_name)
)
SELECT file_name, if(n_terms > {_TERMS_PER_BLOCK}, term_id // {_TERMS_PER_BLOCK}, 0) AS block,
    max(length) AS norm, n_terms, list(term_id ORDER BY term_id) AS term_ids,
    list(tfidf / length ORDER BY term_id) AS weights
FROM entries WHERE length > 0 GROUP BY ALL
"""


def vector_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's unit vector in blocks of up to 512 terms to keep row size bounded."""
    warehouse = Warehouse(spark, data_dir)
    index = weights.build_index(warehouse.corpus, warehouse.n_docs)
    return select_with_file_name(
        vectors.vector_blocks(index, vectors.number_terms(index), _TERMS_PER_BLOCK), "*"
    )


SORTED_COUNT_RECORDS_SQL = f"""
WITH {sql.INDEX}
SELECT row_number() OVER (ORDER BY term, file_name) AS position,
    term || '#####' || file_name || chr(9) || n AS record
FROM counts
"""


def sorted_count_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export term counts as globally sorted text files and return each record with its position."""
    output = output or new_scratch_path(spark, "counts")
    write_term_table(
        weights.doc_word_count(Warehouse(spark, data_dir).corpus), output, "n"
    )
    return read_listing(spark, output)


VERSION_WEIGHTS_SQL = f"""
WITH {sql.INDEX},
version_terms AS (
    SELECT change_id, file_name, unnest({sql.terms("body")}) AS term
    FROM (SELECT DISTINCT * FROM file_changes WHERE action = 'put')
)
SELECT change_id, file_name, term, (1 + log10(count(*))) * log10(1 + max(n_docs // df)) AS tfidf
FROM version_terms JOIN frequencies USING (term) GROUP BY ALL
"""


def weight_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight incoming file versions using the current corpus IDF, without rebuilding the index."""
    warehouse = Warehouse(spark, data_dir)
    version_counts = changes.count_version_terms(
        changes.get_document_versions(warehouse.table("file_changes"))
    )
    corpus_counts = weights.doc_word_count(warehouse.corpus)
    idf_table = weights.inverse_document_frequency(corpus_counts, warehouse.n_docs)
    version_weights = changes.weight_versions(version_counts, idf_table)
    return select_with_file_name(
        version_weights, "change_id", "file_name", "term", "tfidf"
    )


UPDATED_INDEX_SQL = f"""
WITH {sql.CHANGED_CORPUS}, {sql.index("new_lines", "new_files")}
SELECT term, file_name, tfidf FROM weights
"""


def index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored index, creating the index first if it doesn't exist."""
    warehouse = Warehouse(spark, data_dir)
    index = LiveIndex(spark, output or new_scratch_path(spark, "live-index"))
    if not index.exists():
        index.create(warehouse.files, warehouse.listed_corpus)
    index.apply(warehouse.table("file_changes"))
    index.publish()
    return select_with_file_name(index.published(), "*")


POSTING_CHANGES_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM file_changes WHERE action IN ('put', 'remove'))
),
texts AS (
    SELECT file_name, 0 AS step, line FROM {sql.LISTED_LINES}
    UNION ALL SELECT file_name, step, body FROM steps WHERE action = 'put'
),
after AS (
    SELECT *, 1 + log10(count(*)) AS new_tf
    FROM (SELECT file_name, step, unnest({sql.terms("line")}) AS term FROM texts) GROUP BY ALL
),
before AS (SELECT file_name, step + 1 AS step, term, new_tf AS old_tf FROM after)
SELECT change_id, file_name, changed_at, term,
    CASE WHEN old_tf IS NULL THEN 'insert' WHEN new_tf IS NULL THEN 'delete' ELSE 'update' END
        AS operation,
    old_tf, new_tf
FROM before FULL JOIN after USING (file_name, step, term) JOIN steps USING (file_name, step)
WHERE old_tf IS DISTINCT FROM new_tf
"""


def posting_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the term frequency inserts, updates and deletes produced by each file change."""
    warehouse = Warehouse(spark, data_dir)
    posting_changes = changes.compute_posting_changes(
        warehouse.listed_corpus, warehouse.table("file_changes")
    )
    return select_with_file_name(write_and_reload(posting_changes, output), "*")


def _rename_posting_fields(index: DataFrame) -> DataFrame:
    renamed = F.col("postings").cast("array<struct<file_name: string, tf: double>>")
    return index.withColumn("postings", renamed)
