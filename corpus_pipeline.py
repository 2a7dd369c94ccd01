"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, whatever its column names, and modify only ``text`` and
``n_chars``. Every stage processes untruncated texts and returns an empty result for empty input.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``; add ``--work FOLDER`` to make it resumable.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.llm.jaccard import drop_near_duplicates
from wordloom.llm.language import filter_by_language, train_language_model
from wordloom.llm.line_dedup import remove_duplicate_lines
from wordloom.llm.packing import pack_documents
from wordloom.llm.quality import QualityRules, filter_by_quality
from wordloom.llm.queries import TOKENIZER_FILE, tokenizer_path
from wordloom.llm.stages import run_stages
from wordloom.scaling.scratch import new_scratch_path
from wordloom.session import build_session


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or mostly non-prose.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicate rows and rows
    with nulls in other columns are kept.
    """
    return _refresh_char_count(filter_by_quality(docs))


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train a language identifier on labelled documents and drop those in no known language.

    Texts that are null or contain no letters are dropped. Rows without ``lang`` are classified but
    excluded from training; if no row is labelled, all texts with letters are kept. Duplicate rows
    are kept or dropped together. If ``languages`` is given, other known languages are also dropped.
    """
    return filter_by_language(docs, train_language_model(docs), languages=languages)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents, keeping each in one document.

    Rows left too short for the quality rules are dropped; null texts become empty strings. Rows
    with the same id count as one document, and rows with a null id are not counted.
    """
    return _refresh_char_count(
        remove_duplicate_lines(docs, min_words=QualityRules.min_words)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each cluster keeps a single row: the one with the smallest id, with null ids ordered last.
    Texts that are null or contain no words never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 tokens.

    Every row is packed, including duplicates and rows with a null id. A null or empty text is
    encoded as a single end-of-text token.
    """
    packed_df = pack_documents(docs, tokenizer_path(TOKENIZER_FILE))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", clean_lines),
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results go to ``work_dir`` if given, otherwise to scratch tables. A rerun with the same
    ``work_dir`` and ``languages`` skips completed stages.
    """
    stages = []
    for name, stage in STAGES:
        if stage is filter_languages and languages is not None:
            name = " ".join([name, *sorted(languages)])
            stage = partial(stage, languages=languages)
        stages.append((name, partial(stage, spark, sf_dir=sf_dir)))
    source_path = filesystem.join(sf_dir, "documents.parquet")
    return run_stages(
        spark, source_path, stages, work_dir or new_scratch_path(spark, "pipeline")
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line and log each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work", help="a shared folder that keeps finished stages for a restart"
    )
    parser.add_argument(
        "--languages", nargs="+", help="keep only these; default: all known ones"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordloom").setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    packed_df = run_pipeline(spark, args.data_dir, args.work, args.languages)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
