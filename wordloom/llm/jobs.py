"""Job entry points. Each reads Parquet from ``source`` and writes a new ``output`` directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordloom import filesystem
from wordloom.llm import bpe
from wordloom.llm.alignment import align_tokens, count_links
from wordloom.llm.chat import format_chats
from wordloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    compute_item_exposure,
    redact_contaminated,
)
from wordloom.llm.embeddings import cluster_embeddings
from wordloom.llm.jaccard import drop_near_duplicates
from wordloom.llm.language import identify_languages, train_language_model
from wordloom.llm.licenses import scan_licenses, train_license_model
from wordloom.llm.line_dedup import LineDedupConfig, remove_duplicate_lines
from wordloom.llm.packing import assemble_sequences, pack_documents
from wordloom.llm.quality import QualityRules, filter_by_quality
from wordloom.llm.retrieval import rank_documents
from wordloom.llm.sharding import ShardedDataset
from wordloom.llm.tables import read_parquet
from wordloom.llm.tokenizer_pair import TokenizerPair


def clean(
    spark: SparkSession,
    source: str,
    output: str,
    max_lost_percent: int = QualityRules.max_lost_percent,
) -> None:
    """Keep documents that pass the quality rules and remove their non-prose lines."""
    rules = QualityRules(max_lost_percent=max_lost_percent)
    filter_by_quality(read_parquet(spark, source), rules).write.parquet(output)


def tag_languages(
    spark: SparkSession, source: str, output: str, min_score: float = 0.5
) -> None:
    """Train on documents with a `lang` label and add a predicted language to every document."""
    docs = read_parquet(spark, source)
    identify_languages(docs, train_language_model(docs), min_score).write.parquet(
        output
    )


def tag_licenses(spark: SparkSession, source: str, output: str) -> None:
    """Tag each document with the licence notices it contains."""
    docs = read_parquet(spark, source)
    scan_licenses(docs, train_license_model(docs)).write.parquet(output)


def dedup_lines(
    spark: SparkSession,
    source: str,
    output: str,
    min_chars: int = LineDedupConfig.min_chars,
    min_docs: int = LineDedupConfig.min_docs,
) -> None:
    """Deduplicate long lines shared by many documents, keeping each in only one document."""
    config = LineDedupConfig(min_chars, min_docs)
    remove_duplicate_lines(read_parquet(spark, source), config).write.parquet(output)


def dedup_texts(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Keep one document per near-duplicate cluster."""
    docs = read_parquet(spark, source)
    drop_near_duplicates(docs, shingle_words, threshold).write.parquet(output)


def group_vectors(
    spark: SparkSession, source: str, output: str, min_cosine: float = 0.98
) -> None:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    cluster_embeddings(read_parquet(spark, source), min_cosine).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    window_words: int = MatchConfig.window_words,
    containment: float = MatchConfig.containment,
    max_hit_percent: int = 0,
) -> None:
    """Drop documents that contain a passage from a benchmark item."""
    tables = read_parquet(spark, source), read_parquet(spark, benchmark)
    config = MatchConfig(window_words, containment=containment)
    drop_contaminated(*tables, config, max_hit_percent).write.parquet(output)


def redact(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    window_words: int = MatchConfig.window_words,
    containment: float = MatchConfig.containment,
    marker: str = "[cut]",
) -> None:
    """Replace each passage from a benchmark item with a marker, keeping all documents."""
    tables = read_parquet(spark, source), read_parquet(spark, benchmark)
    config = MatchConfig(window_words, containment=containment)
    redact_contaminated(*tables, config, marker).write.parquet(output)


def audit_items(
    spark: SparkSession,
    source: str,
    output: str,
    benchmark: str,
    window_words: int = MatchConfig.window_words,
    containment: float = MatchConfig.containment,
) -> None:
    """For each benchmark item, count the documents that contain a passage from it."""
    tables = read_parquet(spark, source), read_parquet(spark, benchmark)
    compute_item_exposure(
        *tables, MatchConfig(window_words, containment=containment)
    ).write.parquet(output)


def search(
    spark: SparkSession, source: str, output: str, benchmark: str, top: int = 10
) -> None:
    """Retrieve the top-ranked documents for each benchmark item."""
    tables = read_parquet(spark, source), read_parquet(spark, benchmark)
    rank_documents(*tables, top).write.parquet(output)


def render_chats(spark: SparkSession, source: str, output: str) -> None:
    """Convert a chat event log into training text with a loss mask."""
    format_chats(read_parquet(spark, source)).write.parquet(output)


def encode(spark: SparkSession, source: str, output: str, rank_file: str) -> None:
    """Encode each document with the byte-level BPE ranks from a .tiktoken file."""
    vocabulary = bpe.Vocabulary.from_file(rank_file)
    bpe.encode(read_parquet(spark, source), vocabulary).write.parquet(output)


def align(
    spark: SparkSession, source: str, output: str, byte_level_file: str, piece_file: str
) -> None:
    """Write two tokenizers' token alignments to `alignments` and ID pair counts to `links`."""
    alignments_path, links_path = (
        filesystem.join(output, name) for name in ("alignments", "links")
    )
    aligned = align_tokens(
        read_parquet(spark, source), TokenizerPair(byte_level_file, piece_file)
    )
    aligned.write.parquet(alignments_path, compression="zstd")
    count_links(read_parquet(spark, alignments_path)).write.parquet(links_path)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer_file: str,
    max_tokens: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
) -> None:
    """Tokenize documents and pack them into padded, fixed-length sequences."""
    chunks = pack_documents(
        read_parquet(spark, source), tokenizer_file, max_tokens, end_id
    )
    assemble_sequences(chunks, max_tokens, pad_id).write.parquet(output)


def adopt_shards(spark: SparkSession, source: str, output: str) -> None:
    """Register existing `shard=N` directories as a sharded dataset without copying the data."""
    ShardedDataset.adopt(spark, source, output)


def reshard(spark: SparkSession, source: str, output: str, shards: int = 8) -> None:
    """Rebalance a sharded dataset across the given number of shards, minimizing bytes moved."""
    ShardedDataset(spark, source).reshard(shards, output)


JOBS: Sequence[Callable[..., None]] = (
    clean,
    tag_languages,
    tag_licenses,
    dedup_lines,
    dedup_texts,
    group_vectors,
    decontaminate,
    redact,
    audit_items,
    search,
    render_chats,
    encode,
    align,
    pack,
    adopt_shards,
    reshard,
)
