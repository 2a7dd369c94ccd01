"""Shared DuckDB SQL fragments for the reference statements defined alongside the query plans."""

from __future__ import annotations

TOKEN_PATTERN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"


def terms(text_expr: str) -> str:
    """Return a SQL expression that tokenizes ``text_expr`` into a list of terms."""
    tokens = f"regexp_extract_all(lower({text_expr}), '{TOKEN_PATTERN}')"
    return f"list_filter({tokens}, lambda t: regexp_matches(t, '[a-z]'))"


def rank_expr(partition_by: str, score: str, tiebreaker: str) -> str:
    """Return a window expression that ranks rows within a partition by descending score."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 6) DESC, {tiebreaker})"


def index(lines_table: str = "corpus_lines", files_table: str = "corpus_files") -> str:
    """Return the ``occurrences``, ``counts``, ``frequencies`` and ``weights`` CTEs for a corpus."""
    return f"""
occurrences AS (SELECT file_name, unnest({terms("line")}) AS term FROM {lines_table}),
counts AS (SELECT term, file_name, count(*) AS n FROM occurrences GROUP BY ALL),
frequencies AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM {files_table}) AS n_docs FROM counts GROUP BY term
),
weights AS (
    SELECT *, 1 + log10(n) AS tf, log10(1 + n_docs // df) AS idf, tf * idf AS tfidf
    FROM counts JOIN frequencies USING (term)
)"""


def valid_records_cte(table: str) -> str:
    """Return CTEs that parse well-formed records into ``valid`` (``term, file_name, value``)."""
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return rf"""
trimmed AS (
    SELECT shard, line_offset, regexp_replace(record, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS line
    FROM {table}
),
fields AS (
    SELECT *, regexp_extract(line, '(?s)^([^#]+)#####(.+)\t({number_pattern})$', ['t', 'f', 'v']) AS part
    FROM trimmed
),
valid AS (
    SELECT shard, line_offset, lower(part.t) AS term, part.f AS file_name,
        try_cast(part.v AS DOUBLE) AS value
    FROM fields WHERE isfinite(value)
)"""


INDEX = index()

QUERY_TERMS = f"""
query_terms AS (
    SELECT DISTINCT query_id, unnest({terms("query_text")}) AS term FROM saved_queries
)"""

REQUEST_TERMS = f"""
requests AS (SELECT DISTINCT * FROM search_log),
query_terms AS (
    SELECT DISTINCT request_id AS query_id, unnest({terms("query_text")}) AS term FROM requests
)"""

SCORES = f"""
scores AS (
    SELECT query_id, file_name, sum(tfidf) AS score
    FROM query_terms JOIN weights USING (term) GROUP BY ALL
),
ranked AS (SELECT *, {rank_expr("query_id", "score", "file_name")}::INT AS rank FROM scores)"""

SAVED_SEARCHES = f"{INDEX}, {QUERY_TERMS}, {SCORES}"

LOGGED_SEARCHES = f"{INDEX}, {REQUEST_TERMS}, {SCORES}"

UNIT_VECTORS = """
vectors AS (
    SELECT file_name, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY file_name)) AS weight
    FROM weights WHERE tfidf > 0
)"""

POSITIONS = f"""
line_terms AS (
    SELECT file_name, line_offset, unnest(list) AS term, generate_subscripts(list, 1) AS slot
    FROM (SELECT *, {terms("line")} AS list FROM corpus_lines)
),
positions AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_offset, slot) AS pos
    FROM line_terms
)"""

CHANGED_CORPUS = """
latest AS (
    SELECT * FROM file_changes WHERE action IN ('put', 'remove')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1
),
untouched AS (SELECT file_name FROM corpus_files ANTI JOIN latest USING (file_name)),
new_files AS (FROM untouched UNION ALL SELECT file_name FROM latest WHERE action = 'put'),
new_lines AS (
    SELECT file_name, line FROM corpus_lines SEMI JOIN untouched USING (file_name)
    UNION ALL SELECT file_name, body FROM latest WHERE action = 'put'
)"""

LISTED_LINES = "(FROM corpus_lines SEMI JOIN corpus_files USING (file_name))"
