"""Incrementally deduplicate lines that appear in many documents.

Line hashes are stored in leveled, sorted runs, as in an LSM tree. Each batch is anti-joined with
the runs using a sort-merge join to discard entries that cannot change the result, and the rest is
written as a new run. Two runs at the same level are compacted into one at the next, which keeps
the run count logarithmic. All runs use the same bucketing, so joins do not shuffle them.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.llm.columns import fingerprint, let, text_or_empty
from wordloom.scaling.joins import skew_join, get_shuffle_partitions
from wordloom.scaling.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)

_RUN_SCHEMA = "hash binary, n_docs bigint, keeper bigint"
_MANIFEST_FILE = "_RUNS"
_COUNT_COLUMNS = ("n_lines", "n_dropped")


@dataclass(frozen=True)
class LineDedupConfig:
    """A line is a duplicate if its key reaches ``min_chars`` code points and ``min_docs`` documents.

    The key is the line with surrounding ASCII whitespace trimmed and ASCII letters lowercased.
    """

    min_chars: int = 40
    min_docs: int = 5


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig(), n_batches: int = 3
) -> DataFrame:
    """Drop each duplicate line from all documents except the one with the largest ``doc_id``.

    The corpus is added to a new ``LineIndex`` in ``n_batches`` batches; the batch count does not
    affect the result. Every row is returned with its remaining ``text``, its original line count
    ``n_lines``, and ``n_dropped``. Other columns pass through unless they have those names.

    Null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one document.
    Rows with a null ``doc_id`` are not counted and lose all duplicate lines. Empty input gives
    empty output. Each text, however long, is split and rejoined in a single task in linear time.
    """

    def find_drops() -> DataFrame:
        index = LineIndex(
            docs.sparkSession, new_scratch_path(docs.sparkSession, "lines"), rule
        )
        batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
        lines = materialize(_hash_lines(docs, rule).withColumn("batch", batch_col))
        for batch_id in range(n_batches):
            index.add_hashed(batch_id, lines.where(F.col("batch") == batch_id))
        return _find_lines_to_drop(lines, index.repeated())

    return _drop_lines(docs, materialize_with_cleanup(docs.sparkSession, find_drops))


def remove_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig(), min_words: int = 0
) -> DataFrame:
    """Apply ``dedup_lines`` to the text of ``docs``, returning only the original columns.

    A row is dropped only if it lost a line and has fewer than ``min_words`` words left.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = dedup_lines(docs.select("doc_id", "text", passthrough), rule)
    is_long_enough = F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    filtered = deduped.where((F.col("n_dropped") == 0) | is_long_enough)
    return filtered.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


class LineIndex:
    """Incremental index of line hashes, stored in ``folder``. Supports one writer at a time.

    Each run stores the document count and largest ``doc_id`` per hash. Writing the manifest commits
    a batch, so a failed batch can be retried. A document must not appear in more than one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupConfig = LineDedupConfig(),
    ):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.rule = rule
        self.last_batch = -1
        self.n_buckets = get_shuffle_partitions(spark)
        # (subfolder, level) pairs from oldest to newest. Levels are non-increasing.
        self.runs: list[tuple[str, int]] = []
        self._own_runs: list[filesystem.ManagedFolder] = []
        latest = filesystem.find_last_marked_folder(
            spark, self.folder, "batch-*", _MANIFEST_FILE
        )
        if latest:
            manifest = filesystem.read_marker(
                spark, filesystem.join(self.folder, latest, _MANIFEST_FILE)
            )
            if manifest["rule"] != asdict(rule):
                raise ValueError(
                    f"{folder} was built with another rule: {manifest['rule']}"
                )
            self.last_batch = manifest["batch"]
            self.n_buckets = manifest["buckets"]
            self.runs = [(name, level) for name, level in manifest["runs"]]

    def add(self, batch_id: int, docs: DataFrame) -> None:
        """Index a batch of documents. A ``batch_id`` at or below the last committed is skipped."""
        self.add_hashed(batch_id, _hash_lines(docs, self.rule))

    def add_hashed(self, batch_id: int, lines: DataFrame) -> None:
        """Like ``add``, but for a pre-hashed batch with one ``(doc_id, hash)`` row per line."""
        if batch_id <= self.last_batch:
            return
        hash_doc_pairs = lines.select("hash", "doc_id").distinct()
        new_entries = hash_doc_pairs.groupBy("hash").agg(
            F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        for name, _ in self.runs:
            run = self._open(name).where(F.col("n_docs") >= self.rule.min_docs)
            is_redundant = (F.col("hash") == F.col("known")) & (
                F.col("keeper") <= F.col("known_keeper")
            )
            known_duplicates = run.select("hash", "keeper").toDF(
                "known", "known_keeper"
            )
            new_entries = new_entries.join(
                known_duplicates.hint("merge"), is_redundant, "left_anti"
            )

        runs = [*self.runs, (self._write(new_entries), 0)]
        while len(runs) >= 2 and runs[-2][1] == runs[-1][1]:
            runs[-2:] = [(self._write(self._merged(runs[-2:])), runs[-1][1] + 1)]
        filesystem.write_marker(
            self.spark,
            filesystem.join(self.folder, f"batch-{batch_id:012d}", _MANIFEST_FILE),
            {
                "batch": batch_id,
                "buckets": self.n_buckets,
                "rule": asdict(self.rule),
                "runs": runs,
            },
        )
        self.last_batch, self.runs = batch_id, runs

    def repeated(self) -> DataFrame:
        """Return ``(hash, keeper)`` for the duplicate lines across all indexed batches."""
        duplicates = self._merged(self.runs).where(
            F.col("n_docs") >= self.rule.min_docs
        )
        return duplicates.select("hash", "keeper")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate already indexed ``docs`` as ``dedup_lines`` would over all indexed batches."""
        lines = _hash_lines(docs, self.rule)
        drops = materialize_with_cleanup(
            self.spark, lambda: _find_lines_to_drop(materialize(lines), self.repeated())
        )
        return _drop_lines(docs, drops)

    def superseded(self) -> list[str]:
        """List run folders that were replaced by compaction or orphaned by a failed batch."""
        active_runs = {
            name for name, _ in LineIndex(self.spark, self.folder, self.rule).runs
        }
        pattern = filesystem.join(filesystem.escape_glob(self.folder), "run-*")
        folders = filesystem.list_matching_folders(self.spark, pattern)
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in active_runs
        ]

    def prune(self) -> None:
        """Delete ``superseded`` runs written by this instance. Call only when none is being read."""
        self._own_runs = filesystem.remove_managed_folders(
            self._own_runs, self.superseded()
        )

    def _merged(self, runs: list[tuple[str, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _RUN_SCHEMA)
        return reduce(_merge_runs, (self._open(name) for name, _ in reversed(runs)))

    def _write(self, entries: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        path = filesystem.join(self.folder, name)
        self._own_runs.append(filesystem.ManagedFolder(self.spark, path))
        writer = entries.repartition(self.n_buckets, "hash").write.format("parquet")
        with _temp_table_name(self.spark) as table:
            writer.bucketBy(self.n_buckets, "hash").sortBy("hash").saveAsTable(
                table, path=path
            )
        return name

    def _open(self, name: str) -> DataFrame:
        with _temp_table_name(self.spark) as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {self.n_buckets} BUCKETS LOCATION {{path}}",
                path=filesystem.join(self.folder, name),
            )
            return self.spark.table(table)


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Avoid union + groupBy: over bucketed scans, Spark 4.1 can fail to group equal keys together.
    joined = newer.join(
        older.toDF("hash", "n_older", "older_keeper").hint("merge"), "hash", "full"
    )
    return joined.select(
        "hash",
        (F.zeroifnull("n_docs") + F.zeroifnull("n_older")).alias("n_docs"),
        F.greatest("keeper", "older_keeper").alias("keeper"),
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only reads bucketing from a catalog.

    Dropping the table on exit does not affect its files or the DataFrames that read them.
    """
    name = f"wordloom_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _row_key() -> Column:
    """Build a join key that distinguishes rows with different text, even with equal or null IDs."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def _hash_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return ``(row_key, doc_id, place, hash)`` for each line that meets ``rule.min_chars``."""
    keyed = docs.select(_row_key(), F.col("doc_id").cast("long"), "text")
    lines = keyed.select(
        "*", F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.where(F.length(stripped) >= rule.min_chars).select(
        "row_key", "doc_id", "place", fingerprint(key).alias("hash")
    )


def _find_lines_to_drop(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``(row_key, dropped)``, where ``dropped`` holds the line positions to remove."""
    matched = skew_join(
        lines, materialize(duplicates), "hash", spread_by=["row_key", "place"]
    )
    lines_to_drop = matched.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lines_to_drop.groupBy("row_key").agg(F.collect_set("place").alias("dropped"))


def _drop_lines(docs: DataFrame, drops: DataFrame) -> DataFrame:
    rows = docs.drop(*_COUNT_COLUMNS).select(F.struct("*").alias("row"), _row_key())
    rows = rows.withColumn("content", F.col("row").cast("string"))
    dropped_positions = F.coalesce("dropped", F.array())

    def build_output_row(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return (
            F.col("row")
            .withField(
                "text",
                F.array_join(
                    F.transform(remaining_positions, lambda i: lines[i]), "\n"
                ),
            )
            .withField("n_lines", F.size(lines).cast("long"))
            .withField("n_dropped", F.size(dropped_positions).cast("long"))
        )

    joined = skew_join(rows, drops, "row_key", "left", spread_by="content")
    return joined.select(
        F.inline(
            F.array(let(F.split(text_or_empty("row.text"), "\n"), build_output_row))
        )
    )
