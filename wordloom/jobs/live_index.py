"""A stored index that supports incremental document inserts, updates and deletes.

Every weight depends on the document count, so any change would make stored weights stale. The index
stores their three inputs instead: term counts, document frequencies and the document count. A
change touches only the affected documents and their terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions.weights import idf
from wordloom.operators.changes import CHANGE_ORDER, get_latest_changes
from wordloom.operators.weights import doc_word_count, weight_terms, with_tf
from wordloom.scaling.joins import fits_broadcast, lookup_by_key
from wordloom.scaling.scratch import materialize, scratch_scope, measure_table_size
from wordloom.sources.outputs import SUCCESS_MARKER, IncompleteOutputError, is_complete
from wordloom.sources.tables import read_table, write_by_term
from wordloom.sources.versioned import (
    VERSION_NAME_GLOB,
    MergeRule,
    Version,
    VersionedStore,
    appended,
    latest,
    sum_by_key,
)

TABLES = {
    # Latest change per document. Deletes remain as tombstones so an older change cannot undo them.
    "documents": latest(["doc_id"], CHANGE_ORDER),
    # Updated and deleted text is retracted with negative deltas. `held` sums to 1 or 0.
    "counts": sum_by_key(["term", "doc_id"], ["n", "held"]),
    "terms": sum_by_key(["term"], ["df"]),
}


class LiveIndex:
    """A versioned index in one folder. Readers see the previous version until an update commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = VersionedStore(spark, folder, TABLES)
        self._published_folder = filesystem.join(folder, "published")
        self._own_copies: list[filesystem.ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether an initial corpus has been stored."""
        return self.store.current().has("counts")

    def create(self, documents: DataFrame, corpus: DataFrame) -> None:
        """Index the initial corpus. ``documents`` lists each ``doc_id`` once, even empty ones."""
        with self.store.next_version() as version:
            if version.number:
                raise FileExistsError(f"{self.store.folder} already holds an index")
            initial_docs = documents.selectExpr(
                "doc_id",
                "CAST(NULL AS TIMESTAMP) AS changed_at",
                "CAST(NULL AS BIGINT) AS change_id",
                "true AS is_live",
            )
            # Sort by doc_id so updates can skip files that contain no affected documents.
            stored_docs = version.write(
                "documents", initial_docs.orderBy("doc_id"), bulk=True
            )
            version.properties["n_docs"] = stored_docs.count()
            _write_counts(
                version,
                _compute_new_counts(corpus).orderBy("doc_id", "term"),
                bulk=True,
            )

    def apply(self, changes: DataFrame) -> None:
        """Merge a change feed idempotently, without reading the text of other documents."""
        with scratch_scope(self.spark), self.store.next_version() as version:
            apply_changes(version, changes)

    def term_statistics(self) -> DataFrame:
        """Return ``(term, df, idf)`` for terms that currently appear in at least one document."""
        return _read_term_statistics(self.store.current())

    def weights(self, for_terms: DataFrame | None = None) -> DataFrame:
        """Return the current ``(term, doc_id, tfidf)``, covering at least ``for_terms`` if given.

        Reads the published snapshot if it is up to date, and otherwise computes weights for only
        the requested terms.
        """
        version = self.store.current()
        folder = filesystem.join(self._published_folder, version.name)
        if is_complete(self.spark, folder):
            return read_table(self.spark, folder)
        if for_terms is None:
            return _weights(version)
        return _weights(
            version,
            lambda df: lookup_by_key(df, for_terms, "term", spread_by=df.columns),
        )

    def publish(self) -> None:
        """Write a term-sorted snapshot of the current weights for search, keeping earlier ones."""
        version = self.store.current()
        folder = filesystem.join(self._published_folder, version.name)
        if not is_complete(self.spark, folder):
            with scratch_scope(self.spark):
                self._own_copies.append(filesystem.ManagedFolder(self.spark, folder))
                write_by_term(_weights(version), folder)

    def published(self) -> DataFrame:
        """Read the latest complete snapshot of published weights."""
        folder = self._published_folder
        name = filesystem.find_last_marked_folder(
            self.spark, folder, VERSION_NAME_GLOB, SUCCESS_MARKER
        )
        if name is None:
            raise IncompleteOutputError(f"nothing has been published in {folder}")
        return read_table(self.spark, filesystem.join(folder, name))

    def superseded(self) -> list[str]:
        """List folders needed only by earlier versions: compacted parts and older snapshots."""
        snapshot_glob = filesystem.join(
            filesystem.escape_glob(self._published_folder), VERSION_NAME_GLOB
        )
        folders = filesystem.list_matching_folders(self.spark, snapshot_glob)
        complete_folders = [
            folder for folder in folders if is_complete(self.spark, folder)
        ]
        return self.store.superseded() + complete_folders[:-1]

    def prune(self) -> None:
        """Delete ``superseded`` folders this instance wrote. Call only when they have no readers.

        Folders from earlier runs are never deleted; ``superseded`` lists them for manual cleanup.
        """
        self.store.prune()
        self._own_copies = filesystem.remove_managed_folders(
            self._own_copies, self.superseded()
        )


def add_counts(version: Version, counts: DataFrame) -> None:
    """Add ``(term, doc_id, n)`` rows to an open version, for documents with no counts yet."""
    _write_counts(version, _held(counts))


def apply_changes(version: Version, changes: DataFrame) -> None:
    """Apply changes to an open version, skipping any that are stale or already applied."""
    new_changes = _filter_new_changes(version, changes)
    if not measure_table_size(new_changes).rows:
        return
    old_counts = version.read(
        "counts", _make_document_filter(new_changes, spread_by="term")
    )
    retractions = old_counts.selectExpr("term", "doc_id", "-n AS n", "-held AS held")
    _write_counts(
        version,
        TABLES["counts"](retractions.unionByName(_compute_new_counts(new_changes))),
    )
    version.write("documents", new_changes.select("doc_id", *CHANGE_ORDER, "is_live"))
    n_docs_delta = new_changes.agg(
        F.count_if("is_live") - F.count_if("was_live")
    ).first()[0]
    version.properties["n_docs"] += n_docs_delta


def _filter_new_changes(version: Version, changes: DataFrame) -> DataFrame:
    """Return each document's latest change if newer than the stored one, adding ``was_live``."""
    latest_changes = materialize(get_latest_changes(changes))
    stored_docs = version.read(
        "documents", _make_document_filter(latest_changes, spread_by="change_id")
    ).select(
        "doc_id",
        F.struct(*CHANGE_ORDER).alias("applied"),
        F.col("is_live").alias("was_live"),
    )
    is_new = F.col("applied").isNull() | (F.struct(*CHANGE_ORDER) > F.col("applied"))
    return materialize(
        latest_changes.join(stored_docs, "doc_id", "left").where(is_new).drop("applied")
    )


def _make_document_filter(documents: DataFrame, spread_by: str) -> MergeRule:
    return lambda df: lookup_by_key(df, documents, "doc_id", spread_by=spread_by)


def _compute_new_counts(corpus: DataFrame) -> DataFrame:
    return _held(doc_word_count(corpus))


def _held(counts: DataFrame) -> DataFrame:
    return counts.withColumn("held", F.lit(1).cast("long"))


def _write_counts(version: Version, differences: DataFrame, bulk: bool = False) -> None:
    stored_deltas = version.write("counts", differences, bulk)
    version.write(
        "terms", TABLES["terms"](stored_deltas.withColumnRenamed("held", "df")), bulk
    )


def _read_term_statistics(
    version: Version, row_filter: MergeRule = appended
) -> DataFrame:
    idf_weight = idf(F.col("df"), version.properties["n_docs"])
    return version.read("terms", row_filter).withColumn("idf", idf_weight)


def _read_current_counts(version: Version, row_filter: MergeRule) -> DataFrame:
    """Read the current counts. Unchanged documents need no merge, so they can skip the shuffle."""
    deltas = row_filter(version.changes("counts"))
    if not version.has("documents"):
        return deltas
    changed_ids = (
        version.changes("documents")
        .where(F.col("change_id").isNotNull())
        .select("doc_id")
    )
    if not fits_broadcast(changed_ids):
        return TABLES["counts"](deltas)
    merged_counts = TABLES["counts"](
        deltas.join(F.broadcast(changed_ids), "doc_id", "left_semi")
    )
    return merged_counts.unionByName(
        deltas.join(F.broadcast(changed_ids), "doc_id", "left_anti")
    )


def _weights(version: Version, row_filter: MergeRule = appended) -> DataFrame:
    index = weight_terms(
        with_tf(_read_current_counts(version, row_filter)),
        _read_term_statistics(version, row_filter),
    )
    return index.select("term", "doc_id", "tfidf")
