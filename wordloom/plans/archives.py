"""Queries over archived text records written by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem
from wordloom.jobs.table_index import import_index
from wordloom.operators import archives
from wordloom.operators.weights import term_frequency
from wordloom.plans import sql
from wordloom.plans.common import select_with_file_name, write_and_reload
from wordloom.scaling.scratch import new_scratch_path, scratch_scope
from wordloom.sources.records import read_index, write_term_table
from wordloom.sources.tables import read_table, write_by_term
from wordloom.sources.warehouse import Warehouse

IMPORTED_INDEX_SQL = f"""
WITH {sql.valid_records_cte("index_records")}
SELECT term, file_name, last(value ORDER BY shard, line_offset) AS tfidf, count(*) AS n_records
FROM valid GROUP BY ALL
"""


def import_index_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate a text index to a typed table in ``index``, writing invalid lines to ``rejected``."""
    output = output or new_scratch_path(spark, "import")
    index_folder, rejects_folder = (
        filesystem.join(output, name) for name in ("index", "rejected")
    )
    import_index(
        Warehouse(spark, data_dir).archive("index_records"),
        index_folder,
        rejects_folder,
    )
    return select_with_file_name(read_table(spark, index_folder), "*")


INDEX_AUDIT_SQL = f"""
WITH {sql.valid_records_cte("index_records")},
flags AS (
    SELECT shard, line_offset, term,
        rank() OVER (PARTITION BY term, file_name ORDER BY shard, line_offset) > 1 AS repeated,
        term < lag(term) OVER (PARTITION BY shard ORDER BY line_offset) AS misplaced
    FROM valid
)
SELECT shard, count(*) AS n_lines,
    count(*) FILTER (coalesce(line, '') = '') AS n_blank,
    count(*) FILTER (line <> '' AND term IS NULL) AS n_malformed,
    count(term) AS n_valid,
    count(*) FILTER (repeated) AS n_repeated,
    count(*) FILTER (misplaced) AS n_out_of_order
FROM trimmed LEFT JOIN flags USING (shard, line_offset) GROUP BY ALL
"""


def audit_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, duplicate and out-of-order lines per shard of a stored text index."""
    return archives.audit_archive(Warehouse(spark, data_dir).archive("index_records"))


MERGED_INDEX_SQL = f"""
WITH {sql.INDEX}, {sql.valid_records_cte("tf_records")},
archived AS (
    SELECT term, file_name, 'archive' AS origin, last(value ORDER BY shard, line_offset) AS tf
    FROM valid ANTI JOIN corpus_files USING (file_name) GROUP BY ALL
),
merged AS (FROM archived UNION ALL SELECT term, file_name, 'corpus', tf FROM weights),
all_files AS (SELECT file_name FROM archived UNION SELECT file_name FROM corpus_files)
SELECT term, file_name, origin,
    tf * log10(1 + (SELECT count(*) FROM all_files) // count(*) OVER (PARTITION BY term)) AS tfidf
FROM merged
"""


def merge_collections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a merged index of the live corpus and an archive whose source text is unavailable."""
    warehouse = Warehouse(spark, data_dir)
    tf = term_frequency(warehouse.corpus, base=10)
    merged = archives.merge_archive(
        tf, warehouse.files, warehouse.archive("tf_records")
    )
    return select_with_file_name(write_and_reload(merged, output, write_by_term), "*")


PURGED_INDEX_SQL = f"""
WITH {sql.valid_records_cte("index_records")},
old AS (
    SELECT term, file_name, last(value ORDER BY shard, line_offset) AS value,
        file_name NOT IN (SELECT file_name FROM corpus_files) AS stays
    FROM valid GROUP BY term, file_name
),
counted AS (
    SELECT *, count(*) OVER by_term AS old_df, count(*) FILTER (stays) OVER by_term AS new_df,
        (SELECT count(DISTINCT file_name) FROM old) AS old_size,
        (SELECT count(DISTINCT file_name) FROM old WHERE stays) AS new_size
    FROM old WINDOW by_term AS (PARTITION BY term)
)
SELECT term, file_name,
    value * log10(1 + new_size // new_df) / log10(1 + old_size // old_df) AS tfidf
FROM counted WHERE stays
"""


def purge_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of an archived text index, excluding files superseded by the live corpus."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "purged")
    with scratch_scope(spark):
        index = archives.get_latest_records(warehouse.archive("index_records"), "tfidf")
        write_term_table(archives.purge_index(index, warehouse.files), output, "tfidf")
    return select_with_file_name(read_index(spark, output), "*")


RECONCILED_FILES_SQL = f"""
WITH {sql.index(sql.LISTED_LINES)}, {sql.valid_records_cte("tf_records")},
archived AS (
    SELECT term, file_name, last(value ORDER BY shard, line_offset) AS old FROM valid GROUP BY ALL
),
tallies AS (
    SELECT file_name, bool_or(modified_at IS NOT NULL) AS listed,
        count(tf) FILTER (old IS NULL) AS n_added, count(old) FILTER (tf IS NULL) AS n_removed,
        count(*) FILTER (abs(tf - old) > 1e-6) AS n_changed,
        count(*) FILTER (abs(tf - old) <= 1e-6) AS n_equal
    FROM weights FULL JOIN archived USING (term, file_name) FULL JOIN corpus_files USING (file_name)
    GROUP BY ALL
)
SELECT file_name, CASE WHEN NOT listed THEN 'orphaned'
    WHEN n_added + n_removed + n_changed = 0 THEN 'current'
    WHEN n_removed + n_changed + n_equal = 0 THEN 'unindexed' ELSE 'stale' END AS status,
    n_added, n_removed, n_changed, n_equal
FROM tallies
"""


def reconcile_stored_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and archived term frequencies to find files to index, reindex or drop."""
    warehouse = Warehouse(spark, data_dir)
    tf = term_frequency(warehouse.listed_corpus, base=10)
    archive = warehouse.archive("tf_records")
    return select_with_file_name(
        archives.reconcile_archive(tf, warehouse.files, archive), "*"
    )


NAME_CONFLICTS_SQL = r"""
SELECT file_name, lower(file_name) AS folded_name,
    count(*) OVER (PARTITION BY lower(file_name)) - 1 AS n_twins,
    regexp_matches(file_name, '[ \t-\r]') AS has_space,
    contains(file_name, '=') AS has_equals,
    contains(file_name, '#####') AS has_separator
FROM corpus_files QUALIFY n_twins > 0 OR has_space OR has_equals OR has_separator
"""


def file_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names that would collide or be misparsed in legacy text record readers."""
    return select_with_file_name(
        archives.find_name_conflicts(Warehouse(spark, data_dir).files), "*"
    )
