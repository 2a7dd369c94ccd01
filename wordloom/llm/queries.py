"""Predefined queries that run each operator on a full table and summarize the result.

Call them as ``query(spark, data_dir)``. Tokenizer files are looked up in ``tokenizer_dir``, which
defaults to the environment variable ``TOKENIZER_DIR``. The SQL constants are DuckDB equivalents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.llm import bpe
from wordloom.llm.alignment import (
    align_tokens,
    count_links,
    format_alignment,
    score_links,
)
from wordloom.llm.chat import ChatTemplate, format_chats
from wordloom.llm.columns import text_or_empty
from wordloom.llm.decontamination import find_contamination
from wordloom.llm.embeddings import cluster_embeddings
from wordloom.llm.jaccard import cluster_by_jaccard
from wordloom.llm.language import identify_languages, train_language_model
from wordloom.llm.licenses import scan_licenses, train_license_model
from wordloom.llm.line_dedup import dedup_lines
from wordloom.llm.packing import pack_documents
from wordloom.llm.quality import BOILERPLATE_PHRASES, assess_quality
from wordloom.llm.retrieval import rank_documents
from wordloom.llm.sharding import ShardedDataset, document_size
from wordloom.llm.tables import read_parquet
from wordloom.llm.tokenizer_pair import TokenizerPair
from wordloom.scaling.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read all rows and columns of ``<table>.parquet`` from ``data_dir``."""
    return read_parquet(spark, filesystem.join(data_dir, f"{table}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def chat_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return sizes and hashes of the turns and loss text in each formatted conversation.

    Parts are parsed independently. Only hashing requires a conversation's full text in one row.
    """
    formatted = F.col("formatted")
    parsed = format_chats(events, template).select(
        "conv_id",
        "part",
        template.parse(formatted).alias("turns"),
        template.loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).alias("chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )

    def hash_parts(text: Column) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("part", text.alias("text")))
        )
        return F.sha2(F.array_join(sorted_parts["text"], ""), 256)

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_parts(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts(F.col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode(load(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and remaining text hash."""
    deduplicated = dedup_lines(load(spark, data_dir).select("doc_id", "text"))
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT row_id, doc_id, place, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(load(spark, data_dir), shingle_words=3, threshold=0.9)


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2])
         FOR i IN range(1, greatest(2, len(words) - 1))]) END AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    count(*) AS component_size
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document has a licence notice, with licence families and locations."""
    docs = load(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", (F.size("notices") > 0).alias("has_license"), "licenses", "notices"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = load(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs).drop("text", "clean_text")


DOCUMENT_QUALITY_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1),
        range(5) AS steps(step)
    GROUP BY row_id
), lines AS (
    SELECT row_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n,
        len(regexp_extract_all(line, '[|»›·•]| > ')) AS separators,
        len(regexp_extract_all(line, '[!?#*$%&<>=~^]')) AS marks,
        n > 0 AND (
            (separators > 0 AND n - separators <= 3 * (separators + 1))
            OR (length(line) <= 160
                AND regexp_matches(line, '(?i)\b({"|".join(BOILERPLATE_PHRASES)})\b'))
            OR NOT regexp_matches(line, '[.!?:…。！？؟।]')
            OR (marks >= 4 AND 100 * marks > 12 * length(line))) AS removed
    FROM (SELECT row_id, unnest(string_split(body, chr(10))) AS line FROM texts)
), cleaned AS (
    SELECT row_id, count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        coalesce(sum(strlen(line) + 1) FILTER (NOT removed) - 1, 0) AS clean_bytes
    FROM lines GROUP BY row_id
), judged AS (
    SELECT *, len(words) AS n_words, coalesce(covered, 0) AS n_repeat_words, CASE
        WHEN n_words < 10 THEN 'too_short'
        WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive'
        WHEN 100 * (strlen(body) - clean_bytes) > 30 * strlen(body) THEN 'lost_too_much'
    END AS reason
    FROM texts JOIN cleaned USING (row_id) LEFT JOIN repeats USING (row_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, n_repeat_words,
    n_removed_lines, coalesce(reason != 'lost_too_much', false) AS base_failed,
    reason IS NULL AS kept, reason
FROM judged
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"), min_cosine=0.98)


SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = load(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def shard_slots(dataset: ShardedDataset) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by byte size."""
    return dataset.read().select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with its checksum."""
    pieces = pack_documents(
        load(spark, data_dir), tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram benchmark overlap: words covered and items matched."""
    contamination = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_ALPHANUMERIC_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATED_DOCUMENTS_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM (SELECT doc_id, place, ten[:n] AS run FROM ahead, (SELECT DISTINCT n FROM windows))
    JOIN windows USING (run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by integer BM25 score."""
    return rank_documents(load(spark, data_dir), load(spark, data_dir, "benchmark"))


BEST_DOCUMENTS_PER_ITEM_SQL = f"""
WITH counts AS (
    SELECT *, count(*) AS tf
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS_SQL}) AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, count(*) OVER () AS n_docs,
        25 + (75 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS m
    FROM counts GROUP BY doc_id
), postings AS (
    SELECT doc_id, term, (1000000000 * tf) // (1000 * tf + 8 * m) AS impact, floor(
        1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
    FROM counts JOIN lengths USING (doc_id)
), scores AS (
    SELECT item_id, doc_id, sum(w * impact)::BIGINT AS score
    FROM (SELECT item_id, unnest({_ALPHANUMERIC_WORDS_SQL}) AS term FROM benchmark)
    JOIN postings USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by corpus frequency."""
    paths = (
        tokenizer_path(name, tokenizer_dir) for name in (TOKENIZER_FILE, PIECE_FILE)
    )
    aligned = materialize(align_tokens(load(spark, data_dir), TokenizerPair(*paths)))
    digest = F.when(
        F.col("n_groups") > 0, F.sha2(format_alignment("alignment"), 256)
    ).otherwise("")
    scored = score_links(
        aligned.withColumn("groups_sha256", digest), count_links(aligned)
    )
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return scored.select("doc_id", *metric_cols, "groups_sha256")
