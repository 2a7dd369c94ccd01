"""Process a corpus change feed: ``(change_id, doc_id, action, changed_at, text)``.

``put`` upserts a document, ``remove`` deletes it and any other action is ignored.
Changes may arrive late, out of order or more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.weights import log_tf
from wordloom.operators.weights import doc_word_count, weight_terms, with_tf
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ordering import with_row_number
from wordloom.scaling.scratch import materialize

PUT = "put"
REMOVE = "remove"

# Sort order for resolving changes to the same document (last write wins).
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each document's latest change as ``(doc_id, changed_at, change_id, is_live, text)``.

    Each partition keeps only its own latest change per document before the shuffle.
    """
    newest_first = Window.partitionBy("doc_id").orderBy(
        *(F.desc(name) for name in CHANGE_ORDER)
    )
    is_live = F.col("action") == PUT
    return (
        changes.where(F.col("action").isin(PUT, REMOVE))
        .withColumn("age", F.row_number().over(newest_first))
        .where(F.col("age") == 1)
        .select(
            "doc_id",
            *CHANGE_ORDER,
            is_live.alias("is_live"),
            F.when(is_live, F.col("text")).alias("text"),
        )
    )


def get_document_versions(changes: DataFrame) -> DataFrame:
    """Return ``(change_id, doc_id, changed_at, text)`` per distinct ``put``, even if superseded."""
    puts = changes.where(F.col("action") == PUT)
    return puts.select("change_id", "doc_id", "changed_at", "text").distinct()


def count_version_terms(document_versions: DataFrame) -> DataFrame:
    """Tokenize each version's ``text`` into one row per ``term``, with its count ``n``."""
    key_cols = [name for name in document_versions.columns if name != "text"]
    occurrences = document_versions.select(
        *key_cols, F.explode(text.terms("text")).alias("term")
    )
    return occurrences.groupBy(*key_cols, "term").agg(F.count("*").alias("n"))


def weight_versions(counts: DataFrame, idf_table: DataFrame) -> DataFrame:
    """Add ``tfidf`` to the output of ``count_version_terms`` using a fixed corpus IDF.

    Terms missing from ``idf_table`` are dropped.
    """
    return weight_terms(with_tf(materialize(counts)), idf_table, spread_by="change_id")


def apply_changes_to_documents(documents: DataFrame, latest: DataFrame) -> DataFrame:
    """Return every ``doc_id`` that exists after applying the output of ``get_latest_changes``."""
    unchanged = documents.select("doc_id").join(
        latest.select("doc_id"), "doc_id", "left_anti"
    )
    return unchanged.union(latest.where("is_live").select("doc_id"))


def apply_changes_to_counts(
    counts: DataFrame, latest: DataFrame, only_terms: DataFrame | None = None
) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to the term counts, tokenizing only new text."""
    unchanged = skew_join(
        counts, latest.select("doc_id"), "doc_id", "left_anti", spread_by="term"
    )
    return unchanged.unionByName(doc_word_count(latest, only_terms))


def compute_posting_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert document changes into a change feed of the corpus's base-10 term frequencies.

    Emits ``(change_id, doc_id, changed_at, term, operation, old_tf, new_tf)`` whenever a change
    alters a term's count, even if that change is later superseded. The ``operation`` is ``insert``
    if ``old_tf`` is null, ``delete`` if ``new_tf`` is null, and otherwise ``update``.

    Each version is counted once and serves as the after image of its own change and the before
    image of the next. No task has to scan a document's full history, and unchanged documents are
    not tokenized.
    """
    new_text = F.when(F.col("action") == PUT, F.col("text")).alias("text")
    valid_changes = changes.where(F.col("action").isin(PUT, REMOVE))
    deduplicated = valid_changes.select("doc_id", *CHANGE_ORDER, new_text).distinct()
    versions = materialize(
        with_row_number(deduplicated, CHANGE_ORDER, "step", start=1, within="doc_id")
    )
    changed_docs = materialize(
        versions.where("step = 1").select("doc_id", F.expr("0L AS step"))
    )
    initial_versions = skew_join(
        corpus, changed_docs, "doc_id", spread_by=corpus.columns
    )
    texts = [
        table.select("doc_id", "step", "text") for table in (initial_versions, versions)
    ]

    before_after_expr = (
        "stack(2, step, 0L, n, step + 1, n, 0L) AS (step, before, after)"
    )
    diffs = (
        count_version_terms(texts[0].union(texts[1]))
        .selectExpr("doc_id", "term", before_after_expr)
        .groupBy("doc_id", "step", "term")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .where("before != after")
    )
    change_metadata = materialize(versions.drop("text"))
    before, after = F.col("before"), F.col("after")
    operation = (
        F.when(before == 0, "insert").when(after == 0, "delete").otherwise("update")
    )
    enriched = skew_join(
        materialize(diffs), change_metadata, ["doc_id", "step"], spread_by="term"
    )
    return enriched.select(
        "change_id",
        "doc_id",
        "changed_at",
        "term",
        operation.alias("operation"),
        F.when(before > 0, log_tf(before)).alias("old_tf"),
        F.when(after > 0, log_tf(after)).alias("new_tf"),
    )


def apply_posting_changes(tf: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the output of ``compute_posting_changes`` into a ``(term, doc_id, tf)`` replica.

    No document text is needed. Applying any prefix of the feed gives the frequencies as of that
    point, and the merge is idempotent.
    """
    latest_tf = F.max_by(F.struct("new_tf"), F.struct(*CHANGE_ORDER))["new_tf"].alias(
        "tf"
    )
    latest = materialize(feed.groupBy("term", "doc_id").agg(latest_tf))
    join_keys = ["term", "doc_id"]
    unchanged = skew_join(
        tf.select(*join_keys, "tf"), latest, join_keys, "left_anti", spread_by=()
    )
    return unchanged.unionByName(latest.dropna(subset="tf"))
