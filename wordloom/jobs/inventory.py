"""Profile an input before indexing: list its documents, their sizes and the total count.

A glob pattern can match thousands of folders, making it easy to miss two cases that affect every
weight. Files with no terms count towards ``N`` but appear in no index record, and files with the
same name are counted separately but indexed as one document.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.scaling.scratch import scratch_scope
from wordloom.sources.folders import TextFiles, require_no_path_overlap
from wordloom.sources.tables import read_table, write_table

_log = logging.getLogger(__name__)


class InventoryTotals(NamedTuple):
    """Inventory totals. ``n_files`` is ``N``, and ``n_postings`` is the index record count."""

    n_files: int
    n_names: int
    n_shared_names: int
    n_without_terms: int
    n_postings: int


def compute_document_sizes(files: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_files, n_lines, n_occurrences, n_terms)`` per document in either input.

    ``files`` has one row per file and ``corpus`` one row per line; null text counts as a line with
    no terms. ``n_terms`` counts distinct terms across all files with the same ``doc_id``. The text
    is scanned once and pre-aggregated by document and term to spread large documents across tasks.
    """
    terms = F.posexplode_outer(text.terms("text")).alias("place", "term")
    term_counts = (
        corpus.select("doc_id", terms)
        .groupBy("doc_id", "term")
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("n_lines"),
            F.count("term").alias("n"),
        )
    )
    file_rows = files.select("doc_id", F.lit(True).alias("is_file"))
    by_document = term_counts.unionByName(file_rows, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.count("is_file").alias("n_files"),
        F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.zeroifnull(F.sum("n")).alias("n_occurrences"),
        F.count("term").alias("n_terms"),
    )


def compute_totals(sizes: DataFrame) -> InventoryTotals:
    """Aggregate the output of ``compute_document_sizes``. All totals are zero for empty input."""
    totals_df = sizes.agg(
        F.zeroifnull(F.sum("n_files")),
        F.count("*"),
        F.count_if(F.col("n_files") > 1),
        F.count_if(F.col("n_terms") == 0),
        F.zeroifnull(F.sum("n_terms")),
    )
    return InventoryTotals(*totals_df.first())


def run_inventory(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    decompress: bool | None = None,
    name_depth: int = 1,
) -> InventoryTotals:
    """Write a table of document sizes, log the totals and warn about duplicate file names.

    The file list and the text come from a single listing, so the totals match what an index build
    would have seen at that time.
    """
    require_no_path_overlap(spark, input_path, output_folder)
    with scratch_scope(spark):
        source = TextFiles(spark, input_path, decompress, name_depth)
        write_table(
            compute_document_sizes(source.files(), source.lines()), output_folder
        )
    totals = compute_totals(read_table(spark, output_folder))
    _log.info("%s: %s", input_path, totals)
    if totals.n_shared_names:
        _log.warning(
            "%d names stand for several files each; a greater name depth keeps those apart",
            totals.n_shared_names,
        )
    return totals
