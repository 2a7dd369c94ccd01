"""Query plans that search the corpus for a single query or for all saved queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions.dates import utc_date
from wordloom.jobs.table_index import index_table, run_search_batch
from wordloom.operators import (
    positions,
    query_syntax,
    results,
    scoring,
    search,
    similarity,
)
from wordloom.operators.tokens import extract_distinct_terms
from wordloom.operators.weights import (
    build_index,
    compute_counts_and_lengths,
    doc_word_count,
    num_partitions_for_text,
)
from wordloom.plans import sql
from wordloom.plans.common import (
    DEFAULT_QUERY,
    select_with_file_name,
    build_saved_query_index,
    write_and_reload,
    build_full_index,
)
from wordloom.scaling.scratch import materialize, new_scratch_path
from wordloom.sources.tables import read_table, write_by_term
from wordloom.sources.warehouse import Warehouse

_DOCUMENTS_QUERY = "The worthless ré"
_RANKING_COLUMNS = ("query_id", "rank", "file_name", "score")
_RANK_BY_SCORE = sql.rank_expr("query_id", "score", "file_name")
_IN_DEFAULT_QUERY = f"list_contains({sql.terms(repr(DEFAULT_QUERY))}, term)"

KEYWORD_SCORES_SQL = f"""
WITH {sql.INDEX}
SELECT file_name, sum(tfidf) AS score FROM weights WHERE {_IN_DEFAULT_QUERY} GROUP BY ALL
"""


def keyword_search(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Score every file matching a single query, without using a prebuilt index."""
    index = _build_query_index(Warehouse(spark, data_dir), query)
    return select_with_file_name(search.search(index, query), "*")


MATCHED_POSTINGS_SQL = f"""
WITH {sql.INDEX}
SELECT term, file_name, n, df, tfidf,
    tfidf / nullif(sum(tfidf) OVER (PARTITION BY file_name), 0) AS share
FROM weights WHERE {_IN_DEFAULT_QUERY}
"""


def matched_postings(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Explain a search by listing its matched postings and their share of each file's score."""
    explanation = search.explain_search(
        _build_query_index(Warehouse(spark, data_dir), query), query
    )
    return select_with_file_name(
        explanation, "term", "file_name", "n", "df", "tfidf", "share"
    )


DOCUMENT_SCORES_SQL = f"""
WITH {sql.index("(SELECT doc_id AS file_name, text AS line FROM documents)", "documents")}
SELECT file_name AS doc_id, sum(tfidf) AS score FROM weights
WHERE list_contains({sql.terms(repr(_DOCUMENTS_QUERY))}, term) GROUP BY ALL
"""


def table_index_search(
    spark: SparkSession,
    data_dir: str,
    query: str = _DOCUMENTS_QUERY,
    output: str | None = None,
) -> DataFrame:
    """Index ``documents`` into a typed table and run a single query against that index."""
    output = output or new_scratch_path(spark, "index")
    index_table(Warehouse(spark, data_dir).documents, output)
    return search.search(read_table(spark, output), query)


BATCH_SCORES_SQL = f"WITH {sql.SAVED_SEARCHES} FROM scores"


def search_batch_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the index once to ``index`` and all matches for the saved queries to ``scores``."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "batch-search")
    index_path, scores_path = (
        filesystem.join(output, name) for name in ("index", "scores")
    )
    write_by_term(
        build_full_index(warehouse).select("term", "doc_id", "tfidf"), index_path
    )
    run_search_batch(spark, index_path, warehouse.saved_queries, scores_path)
    return select_with_file_name(read_table(spark, scores_path), "*")


TOP_TEN_SQL = f"""
WITH {sql.SAVED_SEARCHES}
SELECT query_id, rank, file_name, score, count(*) OVER (PARTITION BY query_id) AS n_matches
FROM ranked QUALIFY rank <= 10
"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files and the total hit count for each saved query."""
    index, terms = build_saved_query_index(Warehouse(spark, data_dir))
    return select_with_file_name(
        search.ranked_search(index, terms), *_RANKING_COLUMNS, "n_matches"
    )


BOOLEAN_SCORES_SQL = rf"""
WITH {sql.INDEX},
signed AS (
    SELECT DISTINCT query_id, piece[1] AS sign, unnest({sql.terms("piece")}) AS term
    FROM (SELECT *, unnest(regexp_split_to_array(query_text, '[ \t]')) AS piece FROM saved_queries)
),
rules AS (
    SELECT query_id, coalesce(list(term) FILTER (sign = '+'), []) AS required,
        coalesce(list(term) FILTER (sign = '-'), []) AS banned
    FROM signed GROUP BY ALL
),
matches AS (
    SELECT query_id, file_name, sum(tfidf) AS score, list(term) AS held
    FROM (SELECT DISTINCT query_id, term FROM signed) JOIN weights USING (term) GROUP BY ALL
)
SELECT query_id, file_name, score FROM matches JOIN rules USING (query_id)
WHERE list_has_all(held, required) AND NOT list_has_any(held, banned)
"""


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all saved query matches, where ``+word`` is required and ``-word`` is excluded."""
    warehouse = Warehouse(spark, data_dir)
    terms = query_syntax.parse_boolean_queries(warehouse.saved_queries)
    index = build_index(warehouse.corpus, warehouse.n_docs, only_terms=terms)
    return select_with_file_name(query_syntax.boolean_search(index, terms), "*")


PREFIX_SCORES_SQL = rf"""
WITH {sql.INDEX},
patterns AS (
    SELECT query_id, rtrim(word, '*') AS stem, ends_with(word, '*') AS starred
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(query_text), '{sql.TOKEN_PATTERN}\*?')) AS word
        FROM saved_queries
    )
    WHERE regexp_matches(word, '[a-z]') QUALIFY bool_or(starred) OVER (PARTITION BY query_id)
),
covered AS (
    SELECT DISTINCT query_id, term
    FROM patterns JOIN frequencies ON term = stem OR starred AND starts_with(term, stem)
)
SELECT query_id, file_name, count(*) AS n_terms, sum(tfidf) AS score
FROM covered JOIN weights USING (term) GROUP BY ALL
"""


def prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries containing a ``word*`` wildcard, expanding it over the vocabulary."""
    warehouse = Warehouse(spark, data_dir)
    terms = query_syntax.expand_prefixes(
        warehouse.saved_queries, extract_distinct_terms(warehouse.corpus)
    )
    index = build_index(warehouse.corpus, warehouse.n_docs, only_terms=terms)
    return select_with_file_name(query_syntax.prefix_search(index, terms), "*")


PHRASE_HITS_SQL = f"""
WITH {sql.POSITIONS},
slots AS (
    SELECT query_id, len(list) AS size, unnest(list) AS term, generate_subscripts(list, 1) AS nth
    FROM (SELECT *, {sql.terms("query_text")} AS list FROM saved_queries) WHERE len(list) > 1
),
hits AS (
    SELECT query_id, file_name, pos - nth + 1 AS start
    FROM slots JOIN positions USING (term) GROUP BY ALL HAVING count(*) = max(size)
)
SELECT query_id, file_name, count(*) AS n_hits, min(start) AS first_position FROM hits GROUP BY ALL
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files containing each saved query as an exact phrase, with occurrence counts."""
    warehouse = Warehouse(spark, data_dir)
    occurrences = positions.find_positions_for_terms(
        warehouse.corpus, extract_distinct_terms(warehouse.saved_queries)
    )
    return select_with_file_name(
        positions.phrase_search(occurrences, warehouse.saved_queries), "*"
    )


def indexed_phrase_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a positional index and run ``phrase_search`` on it, reading only the query terms."""
    warehouse = Warehouse(spark, data_dir)
    occurrences = positions.compute_term_positions(warehouse.corpus)
    blocks = positions.build_position_blocks(
        occurrences, n_ranges=num_partitions_for_text(warehouse.corpus)
    )
    terms = extract_distinct_terms(warehouse.saved_queries)
    matched_blocks = search.lookup_postings(
        write_and_reload(blocks, output, write_by_term), terms
    )
    hits = positions.phrase_search(
        positions.explode_position_blocks(matched_blocks), warehouse.saved_queries
    )
    return select_with_file_name(hits, "*")


SHORTEST_SPANS_SQL = f"""
WITH {sql.POSITIONS}, {sql.QUERY_TERMS},
ends AS (SELECT query_id, file_name, pos AS stop FROM query_terms JOIN positions USING (term)),
stretches AS (
    SELECT e.query_id, e.file_name, e.stop, min(p.pos) AS start
    FROM (FROM ends JOIN query_terms USING (query_id)) e
    ASOF LEFT JOIN positions p ON p.file_name = e.file_name AND p.term = e.term AND p.pos <= e.stop
    GROUP BY ALL HAVING count(p.pos) = count(*) AND count(*) > 1
)
SELECT query_id, file_name, stop - start + 1 AS span, start AS first_position FROM stretches
QUALIFY row_number() OVER (PARTITION BY query_id, file_name ORDER BY span, start) = 1
"""


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files containing all terms of a saved query, with the shortest covering span."""
    warehouse = Warehouse(spark, data_dir)
    terms = search.extract_query_terms(warehouse.saved_queries)
    occurrences = positions.find_positions_for_terms(warehouse.corpus, terms)
    return select_with_file_name(positions.proximity_search(occurrences, terms), "*")


COSINE_TOP_TEN_SQL = f"""
WITH {sql.INDEX}, {sql.UNIT_VECTORS},
asked AS (
    SELECT query_id, term, (1 + log10(count(*))) * log10(1 + max(n_docs // df)) AS w
    FROM (SELECT query_id, unnest({sql.terms("query_text")}) AS term FROM saved_queries)
    JOIN frequencies USING (term) GROUP BY ALL
),
probes AS (
    SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY query_id)) AS probe FROM asked WHERE w > 0
),
cosines AS (
    SELECT query_id, file_name, sum(probe * weight) AS score
    FROM probes JOIN vectors USING (term) GROUP BY ALL
)
SELECT query_id, {_RANK_BY_SCORE}::INT AS rank, file_name, score FROM cosines QUALIFY rank <= 10
"""


def cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files per saved query by cosine similarity, avoiding length bias."""
    warehouse = Warehouse(spark, data_dir)
    index = build_index(warehouse.corpus, warehouse.n_docs)
    return select_with_file_name(
        scoring.cosine_search(index, warehouse.saved_queries), *_RANKING_COLUMNS
    )


BM25_TOP_TEN_SQL = f"""
WITH {sql.INDEX}, {sql.QUERY_TERMS},
sized AS (
    SELECT *, sum(n) OVER (PARTITION BY file_name) / (sum(n) OVER () / n_docs) AS stretch
    FROM weights
),
scores AS (
    SELECT query_id, file_name, sum(
        ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * stretch))
    ) AS score
    FROM query_terms JOIN sized USING (term) GROUP BY ALL
)
SELECT query_id, {_RANK_BY_SCORE}::INT AS rank, file_name, score FROM scores QUALIFY rank <= 10
"""


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files per saved query by BM25 score."""
    warehouse = Warehouse(spark, data_dir)
    terms = search.extract_query_terms(warehouse.saved_queries)
    counts, lengths = compute_counts_and_lengths(warehouse.corpus, terms)
    return select_with_file_name(
        scoring.bm25_search(counts, lengths, terms, warehouse.n_docs), *_RANKING_COLUMNS
    )


FEEDBACK_TOP_TEN_SQL = f"""
WITH {sql.SAVED_SEARCHES},
offered AS (
    SELECT query_id, term, sum(tfidf) AS total
    FROM ranked JOIN weights USING (file_name) WHERE rank <= 5 GROUP BY ALL
),
added AS (
    SELECT query_id, term, {sql.rank_expr("query_id", "total", "term")} AS nth
    FROM offered ANTI JOIN query_terms USING (query_id, term) QUALIFY nth <= 5
),
lists AS (SELECT query_id, list(term ORDER BY nth) AS list FROM added GROUP BY ALL),
widened AS (
    SELECT query_id, file_name, sum(tfidf) AS score
    FROM (FROM query_terms UNION SELECT query_id, term FROM added) JOIN weights USING (term)
    GROUP BY ALL
)
SELECT query_id, {_RANK_BY_SCORE}::INT AS rank, file_name, score, coalesce(list, []) AS added_terms
FROM widened LEFT JOIN lists USING (query_id) QUALIFY rank <= 10
"""


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved query using pseudo-relevance feedback and return its top 10 files."""
    warehouse = Warehouse(spark, data_dir)
    index = build_index(warehouse.corpus, warehouse.n_docs)
    ranked = scoring.feedback_search(
        index, search.extract_query_terms(warehouse.saved_queries)
    )
    return select_with_file_name(ranked, *_RANKING_COLUMNS, "added_terms")


FACET_COUNTS_SQL = f"""
WITH {sql.SAVED_SEARCHES}
SELECT query_id, owner_name, year(make_timestamp(epoch_us(modified_at)))::INT AS modified_year,
    count(*) AS n_files, max(score) AS best_score, avg(score) AS mean_score
FROM scores JOIN corpus_files USING (file_name) GROUP BY ALL
"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved query's hits by owner and last-modified year (UTC)."""
    warehouse = Warehouse(spark, data_dir)
    year = F.year(utc_date("modified_at")).alias("modified_year")
    facets = warehouse.files.select("doc_id", "owner_name", year)
    return results.count_facets(
        search.score_terms(*build_saved_query_index(warehouse)), facets
    )


SNIPPETS_SQL = f"""
WITH {sql.SAVED_SEARCHES}, {sql.POSITIONS},
best AS (
    SELECT query_id, rank, file_name, score, line_offset, count(DISTINCT term) AS n_terms
    FROM ranked JOIN query_terms USING (query_id) JOIN line_terms USING (file_name, term)
    WHERE rank <= 10 GROUP BY query_id, rank, file_name, score, line_offset
    QUALIFY row_number() OVER (PARTITION BY query_id, rank ORDER BY n_terms DESC, line_offset) = 1
)
SELECT query_id, rank, file_name, score, line_offset, line, n_terms
FROM best JOIN corpus_lines USING (file_name, line_offset)
"""


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files per saved query, each with its best-matching line as a snippet."""
    warehouse = Warehouse(spark, data_dir)
    index, terms = build_saved_query_index(warehouse)
    hits = search.top_k_per_query(search.score_terms(index, terms), 10)
    snippets = results.with_snippets(hits, warehouse.corpus, terms)
    return select_with_file_name(
        snippets,
        *_RANKING_COLUMNS,
        "line_offset",
        F.col("text").alias("line"),
        "n_terms",
    )


SIMILAR_TO_BEST_HIT_SQL = f"""
WITH {sql.SAVED_SEARCHES}, {sql.UNIT_VECTORS},
sources AS (SELECT query_id, file_name AS source_file FROM ranked WHERE rank = 1),
cosines AS (
    SELECT a.file_name AS source_file, b.file_name, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN vectors b USING (term)
    WHERE a.file_name IN (SELECT source_file FROM sources) AND a.file_name <> b.file_name
    GROUP BY ALL
)
SELECT query_id, source_file, {sql.rank_expr("query_id", "similarity", "file_name")}::INT AS rank,
    file_name, similarity
FROM sources JOIN cosines USING (source_file) QUALIFY rank <= 10
"""


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 files most similar to each saved query's top hit."""
    warehouse = Warehouse(spark, data_dir)
    index = build_index(warehouse.corpus, warehouse.n_docs)
    similar_docs = similarity.more_like_this(
        index, search.extract_query_terms(warehouse.saved_queries)
    )
    source_file = F.col("source_id").alias("source_file")
    return select_with_file_name(
        similar_docs, "query_id", source_file, "rank", "file_name", "similarity"
    )


RELATED_TERMS_SQL = f"""
WITH {sql.SAVED_SEARCHES},
matches AS (SELECT *, count(*) OVER (PARTITION BY query_id) AS m FROM scores),
candidates AS (
    SELECT query_id, term, count(*) AS n_both, 2 * count(*) / max(m + df) AS dice
    FROM matches JOIN weights USING (file_name) GROUP BY ALL
)
SELECT query_id, {sql.rank_expr("query_id", "dice", "term")}::INT AS rank, term, n_both, dice
FROM candidates ANTI JOIN query_terms USING (query_id, term) QUALIFY rank <= 10
"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 10 refinement terms for each saved query, drawn from its matching files."""
    warehouse = Warehouse(spark, data_dir)
    terms = search.extract_query_terms(warehouse.saved_queries)
    related = results.related_terms(
        doc_word_count(warehouse.corpus, together=True), terms
    )
    return related.select("query_id", "rank", "term", "n_both", "dice")


def _build_query_index(warehouse: Warehouse, query: str) -> DataFrame:
    """Build an index restricted to the terms in ``query``."""
    terms = materialize(search.tokenize_query(warehouse.spark, query))
    return build_index(warehouse.corpus, warehouse.n_docs, only_terms=terms)
