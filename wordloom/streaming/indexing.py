"""Streaming jobs that incrementally maintain a corpus's term counts, frequencies and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions import text
from wordloom.jobs import live_index
from wordloom.jobs.live_index import LiveIndex
from wordloom.operators.weights import doc_word_count, with_tf
from wordloom.scaling.scratch import materialize
from wordloom.sources.folders import read_corpus_stream
from wordloom.sources.raw_files import read_lines
from wordloom.sources.versioned import Version, appended, sum_by_key
from wordloom.streaming.job import StreamJob


class WordCounts(StreamJob):
    """Counts terms in a stream of ``(doc_id, text)`` lines, which may arrive out of order."""

    tables = {"counts": sum_by_key(["term", "doc_id"], ["n"])}

    def update(self, batch: DataFrame, version: Version) -> None:
        version.write("counts", doc_word_count(batch))

    def result(self) -> DataFrame:
        """Return ``(term, doc_id, n, tf)``, where ``tf`` is the log10-scaled term frequency."""
        return with_tf(self.store.current().read("counts"))


class FolderIndex(StreamJob):
    """Maintains a TF-IDF index of a watched folder. New files must be complete and immutable.

    Each file's text is read once. Weights are computed from the stored counts at read time, so
    older files always use the current document count and document frequencies. Each batch's files,
    including empty ones, are committed atomically with their counts, so every version indexes
    exactly the files ingested so far.
    """

    tables = {**live_index.TABLES, "files": appended}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watched_folder: str,
        decompress: bool | None = None,
    ):
        filesystem.require_disjoint_paths(spark, folder, watched_folder)
        super().__init__(spark, folder)
        self.watched_folder = filesystem.qualify_path(spark, watched_folder)
        self.index = LiveIndex(spark, folder)
        self._decompress = decompress

    def source(self) -> DataFrame:
        """Return the input stream for this job."""
        return read_corpus_stream(self.spark, self.watched_folder, self._decompress)

    def update(self, batch: DataFrame, version: Version) -> None:
        # Keep rows without terms as a null term, so one pass yields both counts and the file list.
        terms = F.explode_outer(text.terms("text")).alias("term")
        by_term = batch.select(terms, "doc_id", "raw_path").groupBy(
            "term", "doc_id", "raw_path"
        )
        batch_counts = materialize(by_term.agg(F.count("*").alias("n")))
        batch_files = batch_counts.groupBy("doc_id").agg(
            F.max("raw_path").alias("path")
        )
        if version.has("files"):
            batch_files = batch_files.join(version.read("files"), "doc_id", "left_anti")
        new_files = version.write("files", batch_files)
        n_new_files, n_raw_files = new_files.agg(F.count("*"), F.count("path")).first()

        counts = batch_counts.dropna(subset="term").drop("raw_path")
        if n_raw_files:
            counts = counts.union(doc_word_count(read_lines(new_files.dropna())))
        live_index.add_counts(version, counts)
        version.properties["n_docs"] = version.properties.get("n_docs", 0) + n_new_files

    def result(self) -> DataFrame:
        """Return the index as ``(term, doc_id, tfidf)``; empty until the first file is ingested."""
        if not self.index.exists():
            return self.spark.createDataFrame(
                [], "term string, doc_id string, tfidf double"
            )
        return self.index.weights()


class ChangeFeed(StreamJob):
    """Applies a stream of document changes to an existing ``LiveIndex`` in ``folder``."""

    tables = live_index.TABLES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.index = LiveIndex(spark, folder)

    def update(self, batch: DataFrame, version: Version) -> None:
        live_index.apply_changes(version, batch)

    def result(self) -> DataFrame:
        """Return ``(term, df, idf)`` for terms that currently occur in at least one document."""
        return self.index.term_statistics()
