"""Audit, deduplicate, purge and merge the text records written by earlier runs.

An archive is a table of stored lines: ``(shard, line_offset, record)``. Records are ordered by
shard name (bytewise), then by line offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions import records
from wordloom.functions.weights import idf
from wordloom.operators.weights import inverse_document_frequency, weight_terms
from wordloom.scaling.joins import skew_join, join_broadcasting_hot_keys
from wordloom.scaling.ordering import MAX, aggregate_preceding, get_value_range
from wordloom.scaling.scratch import materialize, measure_table_size
from wordloom.sources.records import parse_records


def get_latest_records(archive: DataFrame, value_col: str) -> DataFrame:
    """Return the latest valid record for each term and document.

    The output is ``(term, doc_id, value_col, n_records)``.
    """
    latest_value = F.max_by(value_col, F.struct("shard", "line_offset"))
    return (
        parse_records(archive, value_col)
        .groupBy("term", "doc_id")
        .agg(latest_value.alias(value_col), F.count("*").alias("n_records"))
    )


def audit_archive(archive: DataFrame) -> DataFrame:
    """Compute data quality counts for each shard.

    The output is ``(shard, n_lines, n_blank, n_malformed, n_valid, n_repeated, n_out_of_order)``.
    A valid record is repeated if an earlier one in any shard has the same term and document. It is
    out of order if its term sorts before that of the previous valid record in the same shard.
    """
    line_counts = archive.groupBy("shard").agg(
        F.count("*").alias("n_lines"),
        F.count_if(records.is_blank(F.col("record"))).alias("n_blank"),
    )
    valid = materialize(parse_records(archive, "value").drop("value"))
    entries = valid.select(
        "shard", "line_offset", F.struct("line_offset", "term").alias("entry")
    )
    offset_range = get_value_range(valid, "line_offset")
    valid_counts = (
        aggregate_preceding(
            entries, "shard", "line_offset", "entry", MAX, "previous", offset_range
        )
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_valid"),
            F.count_if(F.col("entry.term") < F.col("previous.term")).alias(
                "n_out_of_order"
            ),
        )
    )
    first_shards = valid.groupBy("term", "doc_id").agg(F.min("shard").alias("shard"))
    first_seen_counts = first_shards.groupBy("shard").agg(
        F.count("*").alias("n_original")
    )
    shard_stats = (
        line_counts.join(valid_counts, "shard", "left")
        .join(first_seen_counts, "shard", "left")
        .fillna(0)
    )
    return shard_stats.select(
        "shard",
        "n_lines",
        "n_blank",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_valid")).alias("n_malformed"),
        "n_valid",
        (F.col("n_valid") - F.col("n_original")).alias("n_repeated"),
        "n_out_of_order",
    )


def merge_archive(tf: DataFrame, documents: DataFrame, archive: DataFrame) -> DataFrame:
    """Build one ``(term, doc_id, origin, tfidf)`` index from live and archived term frequencies.

    ``tf`` and the archive both hold base-10 term frequencies. Archived records for a document that
    is also in the live ``documents`` are stale and are dropped.
    """
    stored = materialize(get_latest_records(archive, "tf").drop("n_records"))
    live_ids = documents.select("doc_id")
    archived = skew_join(
        stored, live_ids, "doc_id", "left_anti", spread_by="term", reused=True
    )
    n_docs = live_ids.union(archived.select("doc_id").distinct()).count()
    merged = (
        materialize(tf)
        .withColumn("origin", F.lit("corpus"))
        .unionByName(archived.withColumn("origin", F.lit("archive")))
    )
    index = weight_terms(merged, inverse_document_frequency(merged, n_docs))
    return index.select("term", "doc_id", "origin", "tfidf")


def purge_index(index: DataFrame, removed: DataFrame) -> DataFrame:
    """Delete the ``removed`` documents and reweight the index as if it were built without them.

    The output is ``(term, doc_id, tfidf)``. ``index`` has one row per term and document. Each
    weight is TF times IDF, and both the old and new IDF can be derived from the index, so weights
    are rescaled by their ratio. The document count also comes from the index, so documents without
    any terms are not counted.
    """
    index = materialize(index.select("term", "doc_id", "tfidf"))
    documents = materialize(index.select("doc_id").distinct())
    deleted = documents.join(removed.select("doc_id"), "doc_id", "left_semi")
    deleted = materialize(deleted.withColumn("is_gone", F.lit(True)))
    n_before = measure_table_size(documents).rows
    n_after = n_before - measure_table_size(deleted).rows

    flagged = skew_join(index, deleted, "doc_id", "left", spread_by="term", reused=True)
    is_retained = F.col("is_gone").isNull()
    frequencies = flagged.groupBy("term").agg(
        F.count("*").alias("df_before"), F.count_if(is_retained).alias("df")
    )
    # Compute the ratio first so that weights stay bit-identical when the IDF is unchanged.
    ratio = idf(F.col("df"), n_after) / idf(F.col("df_before"), n_before)
    ratios = materialize(
        frequencies.where("df > 0").select("term", "df", ratio.alias("ratio"))
    )
    retained = join_broadcasting_hot_keys(
        flagged.where(is_retained), ratios, "term", "df", spread_by="doc_id"
    )
    return retained.select(
        "term", "doc_id", (F.col("tfidf") * F.col("ratio")).alias("tfidf")
    )


def reconcile_archive(
    tf: DataFrame, documents: DataFrame, archive: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare each document's current term frequencies with the archived ones.

    The output is ``(doc_id, status, n_added, n_removed, n_changed, n_equal)``. The counts are of
    terms only in ``tf``, only in the archive, in both with different values, and in both with equal
    values. A document missing from ``documents`` is ``orphaned``. The others are ``current`` if
    nothing differs, ``unindexed`` if nothing is archived, and otherwise ``stale``.
    """
    current_tf = F.col("tf")
    stored_tf = F.col("stored")
    is_changed = F.abs(current_tf - stored_tf) > tolerance
    conditions = {
        "n_added": stored_tf.isNull(),
        "n_removed": current_tf.isNull(),
        "n_changed": is_changed,
        "n_equal": ~is_changed,
    }
    diff_counts = (
        tf.join(get_latest_records(archive, "stored"), ["term", "doc_id"], "full")
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    listed_docs = documents.select("doc_id", F.lit(True).alias("is_listed"))
    status = (
        F.when(F.col("is_listed").isNull(), "orphaned")
        .when(F.expr("n_added + n_removed + n_changed = 0"), "current")
        .when(F.expr("n_removed + n_changed + n_equal = 0"), "unindexed")
        .otherwise("stale")
    )
    all_docs = listed_docs.join(diff_counts, "doc_id", "full").fillna(
        0, list(conditions)
    )
    return all_docs.select("doc_id", status.alias("status"), *conditions)


def find_name_conflicts(documents: DataFrame) -> DataFrame:
    """Find the document names that legacy text record readers would merge or misparse.

    Those readers lowercase names and split them on whitespace, ``=`` and the key separator.
    The output is ``(doc_id, folded_name, n_twins, has_space, has_equals, has_separator)``.
    """
    name = F.col("doc_id")
    names = documents.select(name, F.lower(name).alias("folded_name"))
    collisions = names.groupBy("folded_name").agg((F.count("*") - 1).alias("n_twins"))
    collisions = materialize(collisions.where(F.col("n_twins") > 0))
    flagged = skew_join(
        names, collisions, "folded_name", "left", spread_by="doc_id"
    ).select(
        name,
        "folded_name",
        F.coalesce("n_twins", F.lit(0)).alias("n_twins"),
        name.rlike(r"\s").alias("has_space"),
        name.contains("=").alias("has_equals"),
        name.contains(records.KEY_SEPARATOR).alias("has_separator"),
    )
    return flagged.where("n_twins > 0 OR has_space OR has_equals OR has_separator")
