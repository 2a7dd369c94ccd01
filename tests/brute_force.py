"""Plain-Python reference implementations and helpers for building small test inputs."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

Texts = dict[str, str | None]


def terms(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*", (text or "").lower())
    return [token for token in tokens if regex.search("[a-z]", token)]


def term_counts(texts: Texts) -> Counter:
    return Counter((term, doc) for doc, text in texts.items() for term in terms(text))


def index(texts: Texts, n_docs: int | None = None) -> dict[tuple[str, str], float]:
    term_freqs = term_counts(texts)
    doc_freqs = Counter(term for term, _ in term_freqs)
    return {
        (term, doc): (1 + math.log10(tf))
        * math.log10(1 + (n_docs or len(texts)) // doc_freqs[term])
        for (term, doc), tf in term_freqs.items()
    }


def scores(
    weights: dict[tuple[str, str], float], query: str | None
) -> dict[str, float]:
    query_terms = set(terms(query))
    doc_scores = Counter()
    for (term, doc), weight in weights.items():
        if term in query_terms:
            doc_scores[doc] += weight
    return dict(doc_scores)


def rank_by_score(doc_scores: dict[str, float]) -> list[tuple[str, float]]:
    return sorted(doc_scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))


def normalized_tfidf_matrix(texts: Texts) -> tuple[list[str], list[str], np.ndarray]:
    """Return the ids of documents with terms, the vocabulary and the L2-normalized dense matrix."""
    weights = index(texts)
    columns, rows = (
        {key: i for i, key in enumerate(sorted(set(axis)))} for axis in zip(*weights)
    )
    matrix = np.zeros((len(rows), len(columns)))
    for (term, doc), weight in weights.items():
        matrix[rows[doc], columns[term]] = weight
    return (
        list(rows),
        list(columns),
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
    )


def flatten_to_rows(mapping: dict[tuple, float]) -> list[tuple]:
    return [(*key, value) for key, value in mapping.items()]


def generate_topic_texts(n_docs: int, n_topics: int = 4, seed: int = 1) -> Texts:
    """Generate documents with ids ``<topic>-<index>`` that mix common and topic-specific words."""
    rng = random.Random(seed)
    common_words = [f"c{i}" for i in range(200)]
    zipf_weights = [1 / rank for rank in range(1, 201)]
    texts: Texts = {}
    for doc_index in range(n_docs):
        topic, length = doc_index % n_topics, rng.randint(15, 60)
        topic_words = rng.choices([f"t{topic}w{i}" for i in range(25)], k=length // 2)
        texts[f"{topic}-{doc_index}"] = " ".join(
            rng.choices(common_words, zipf_weights, k=length) + topic_words
        )
    return {**texts, "null": None, "digits": "1 2 3"}


def table(spark: SparkSession, columns: str, rows) -> DataFrame:
    """Create a DataFrame from Python rows and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def corpus(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a corpus DataFrame with one row per line of text."""
    rows = [
        (doc, offset, line)
        for doc, text in texts.items()
        for offset, line in enumerate([None] if text is None else text.split("\n"))
    ]
    return table(spark, "doc_id line_offset text", rows)


def create_queries_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "query_id text", enumerate(texts))


def write_folder(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read all lines from a job's part files, in file name order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]
