"""Term counts, frequencies and TF-IDF weights."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.records import MAX_PART_FILES
from wordloom.functions.weights import LogBase, idf, log_tf
from wordloom.operators.tokens import extract_bigrams, extract_term_occurrences
from wordloom.scaling.joins import (
    fits_broadcast,
    skew_join,
    join_broadcasting_hot_keys,
    num_partitions_for,
)
from wordloom.scaling.scratch import materialize, measure_table_size

TEXT_BYTES_PER_TASK = 8 << 20
# Bigrams with a higher estimated count are spread across tasks. Every row is indexed either way.
_HOT_OCCURRENCES = 200_000
_SAMPLED_ROWS = 0.002
# Maximum number of rows a task buffers for a single term while counting them.
_MAX_BUFFERED_ROWS = 2**16
# Tables with fewer rows aren't worth splitting, since each range partition becomes a file.
_SMALL_FILE_ROWS = 2**15
# Approximate size of each chunk of occurrences that a task aggregates.
_CHUNK_BYTES = 32 << 20
# In much larger files, terms and doc IDs overflow Parquet's dictionaries and use plain encoding.
_COUNTS_PER_FILE = 2**20


def doc_word_count(
    corpus: DataFrame,
    only_terms: DataFrame | None = None,
    together: bool = False,
    by_term: bool = False,
) -> DataFrame:
    """Count the occurrences of each term in each document, returning ``(term, doc_id, n)``.

    ``only_terms``, a table with a ``term`` column, restricts the result to those terms. The filter
    is applied before the shuffle if that table can be broadcast.

    Without ``only_terms``, ``together`` clusters the counts by document, at the cost of an extra
    pass to measure the text. They then compress well, and per-document sums are computed map-side.
    ``by_term`` instead range-partitions them by term, so sorting needs no additional shuffle.
    """
    occurrences = extract_term_occurrences(corpus)
    if only_terms is None and by_term:
        return _count_by_term(occurrences)
    if only_terms is None:
        return (
            _count_by_document(corpus) if together else _count_occurrences(occurrences)
        )
    if not fits_broadcast(only_terms):
        only_terms = materialize(only_terms.select("term").distinct())
    if fits_broadcast(only_terms):
        return _count_occurrences(
            occurrences.join(F.broadcast(only_terms), "term", "left_semi")
        )
    counts = materialize(_count_occurrences(occurrences))
    return skew_join(counts, only_terms, "term", "left_semi", spread_by="doc_id")


def num_partitions_for_text(corpus: DataFrame) -> int:
    """Estimate the number of partitions needed to sort or group one row per word in memory."""
    n_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0]
    return num_partitions_for(corpus.sparkSession, n_bytes or 0, TEXT_BYTES_PER_TASK)


def compute_counts_and_lengths(
    corpus: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute counts for at least ``terms`` and ``(doc_id, length)`` over all terms in one pass."""
    occurrences = extract_term_occurrences(corpus)
    if fits_broadcast(terms):
        # Map all other terms to null so they aggregate into a single row per document.
        requested_terms = F.broadcast(
            terms.select(F.col("term").alias("wanted")).distinct()
        )
        joined = occurrences.join(
            requested_terms, F.col("term") == F.col("wanted"), "left"
        )
        occurrences = joined.select(F.col("wanted").alias("term"), "doc_id")
    counts = materialize(_count_occurrences(occurrences))
    doc_lengths = counts.groupBy("doc_id").agg(F.sum("n").alias("length"))
    return counts.where(F.col("term").isNotNull()), materialize(doc_lengths)


def term_frequency(corpus: DataFrame, base: LogBase = "e") -> DataFrame:
    """Return ``(term, doc_id, tf)``, where ``tf = 1 + log(n)`` in base ``"e"`` or 10."""
    return with_tf(doc_word_count(corpus), base).drop("n")


def with_tf(counts: DataFrame, base: LogBase = 10) -> DataFrame:
    """Add a ``tf`` column to ``counts``. The default log base is the one used for TF-IDF."""
    return counts.withColumn("tf", log_tf(F.col("n"), base))


def document_frequency(postings: DataFrame) -> DataFrame:
    """Compute ``(term, df)`` from ``postings``, which must have one row per term and document."""
    return postings.groupBy("term").agg(F.count("*").alias("df"))


def corpus_size(corpus: DataFrame) -> DataFrame:
    """Return a single row with the document count ``n_docs``, including documents with no terms."""
    return corpus.agg(F.count_distinct("doc_id").alias("n_docs"))


def validate_corpus_size(n_docs: int | None) -> None:
    """Raise ``ValueError`` if ``n_docs < 1``, which would make every weight zero or undefined."""
    if n_docs is not None and n_docs < 1:
        raise ValueError(f"the number of documents must be at least 1, got {n_docs}")


def inverse_document_frequency(
    postings: DataFrame, n_docs: int, integer_division: bool = True
) -> DataFrame:
    """Compute ``(term, df, idf)`` for a corpus of ``n_docs`` documents."""
    idf_expr = idf(F.col("df"), n_docs, integer_division)
    return document_frequency(postings).withColumn("idf", idf_expr)


def weight_terms(
    tf: DataFrame, idf_table: DataFrame, reused: bool = False, spread_by: str = "doc_id"
) -> DataFrame:
    """Join term frequencies to ``(term, df, idf)`` and add ``tfidf``, dropping unmatched terms."""
    joined = join_broadcasting_hot_keys(
        tf, materialize(idf_table), "term", "df", spread_by=spread_by, reused=reused
    )
    return joined.withColumn("tfidf", F.col("tf") * F.col("idf"))


def with_tfidf_presorted(tf: DataFrame, n_docs: int) -> DataFrame:
    """Add ``df, idf, tfidf`` to term frequencies sorted by term, preserving row order.

    A term's ``df`` is the length of its run of consecutive rows. A broadcast lookup covers the few
    terms whose run is very long or non-contiguous, e.g. split across partitions. ``tf`` is scanned
    twice, so its rows, order and partitioning must be deterministic.
    """
    run_stats = (
        tf.select("term", F.monotonically_increasing_id().alias("place"))
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            (F.max("place") - F.min("place") + 1).alias("span"),
        )
    )
    is_bufferable = (F.col("span") == F.col("df")) & (F.col("df") <= _MAX_BUFFERED_ROWS)
    joined = tf.join(
        F.broadcast(materialize(run_stats.where(~is_bufferable).drop("span"))),
        "term",
        "left",
    )

    def fill_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, run_lengths = batch["term"].value_counts().flatten()
        doc_freqs = pc.coalesce(
            batch["df"], run_lengths.take(pc.index_in(batch["term"], terms))
        )
        return batch.set_column(batch.schema.get_field_index("df"), "df", doc_freqs)

    def compute_run_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            (rows,) = (
                pa.Table.from_batches([*buffer, batch]).combine_chunks().to_batches()
            )
            has_open_run = not rows["df"][-1].is_valid
            end = (
                rows["term"].index(rows["term"][-1]).as_py()
                if has_open_run
                else len(rows)
            )
            buffer = [rows.slice(end)] if has_open_run else []
            if end:
                yield fill_doc_frequencies(rows.slice(0, end))
        yield from map(fill_doc_frequencies, buffer)

    return (
        joined.mapInArrow(compute_run_lengths, joined.schema)
        .withColumn("idf", idf(F.col("df"), n_docs))
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def with_tfidf(
    counts: DataFrame, n_docs: int, integer_division: bool = True, reused: bool = False
) -> DataFrame:
    """Add ``tf, df, idf, tfidf`` to counts. Set ``reused`` if the result is read more than once."""
    counts = materialize(counts)
    idf_table = inverse_document_frequency(counts, n_docs, integer_division)
    return weight_terms(with_tf(counts), idf_table, reused)


def build_index(
    corpus: DataFrame, n_docs: int, only_terms: DataFrame | None = None
) -> DataFrame:
    """Build a ``(term, doc_id, n, tf, df, idf, tfidf)`` index that is cheap to read repeatedly.

    Each term is weighted independently, so an index restricted to ``only_terms`` gives the same
    results as the full index for queries that use only those terms.
    """
    return with_tfidf(
        doc_word_count(corpus, only_terms, together=True), n_docs, reused=True
    )


def tfidf(
    corpus: DataFrame, n_docs: int | None = None, integer_division: bool = True
) -> DataFrame:
    """Compute the ``(term, doc_id, tfidf)`` index of a corpus, without length normalisation.

    Pass ``n_docs`` if some documents, such as empty files, have no rows in ``corpus``.
    """
    validate_corpus_size(n_docs)
    n_docs = n_docs or corpus_size(corpus).first().n_docs
    index = with_tfidf(doc_word_count(corpus), n_docs, integer_division)
    return index.select("term", "doc_id", "tfidf")


def word_pair_index(corpus: DataFrame, n_docs: int) -> DataFrame:
    """Build a TF-IDF index of bigrams: adjacent terms within a row, joined by a space.

    There are nearly as many distinct bigrams as postings, so a document frequency table would be as
    large as the index. Instead, each bigram is counted and weighted in one task after a single
    shuffle. Only hot bigrams, detected by sampling, use such a table, to avoid skewed tasks.
    """

    def extract_bigram_terms(rows: DataFrame) -> DataFrame:
        return extract_bigrams(rows).selectExpr(
            "concat_ws(' ', term, following) AS term", "doc_id"
        )

    sample_counts = (
        extract_bigram_terms(corpus.sample(_SAMPLED_ROWS, seed=0))
        .groupBy("term")
        .count()
    )
    hot_keys = materialize(
        sample_counts.where(F.col("count") > _HOT_OCCURRENCES * _SAMPLED_ROWS).select(
            "term"
        )
    )
    regular_bigrams, hot_bigrams = (
        extract_bigram_terms(corpus).join(F.broadcast(hot_keys), "term", how)
        for how in ("left_anti", "left_semi")
    )
    index = (
        with_tf(
            _count_occurrences(
                regular_bigrams.repartition(num_partitions_for_text(corpus), "term")
            )
        )
        .withColumn("df", F.count("*").over(Window.partitionBy("term")))
        .withColumn("idf", idf(F.col("df"), n_docs))
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )
    if not measure_table_size(hot_keys).rows:
        return index
    return index.unionByName(with_tfidf(_count_occurrences(hot_bigrams), n_docs))


def build_index_per_collection(corpus: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build one index per collection in a single pass, as ``(collection, term, doc_id, tfidf)``.

    ``memberships`` maps each ``doc_id`` to one non-null ``collection``. Document counts and
    document frequencies are computed per collection; unmapped documents are excluded.
    """
    memberships = materialize(memberships.select("doc_id", "collection"))
    collection_sizes = materialize(
        memberships.groupBy("collection").agg(F.count("*").alias("n_docs"))
    )
    counts = skew_join(
        materialize(doc_word_count(corpus)),
        memberships,
        "doc_id",
        spread_by="term",
        reused=True,
    )
    doc_freqs = counts.groupBy("collection", "term").agg(F.count("*").alias("df"))
    idf_table = skew_join(
        doc_freqs, collection_sizes, "collection", spread_by="term"
    ).select("collection", "term", "df", idf(F.col("df"), F.col("n_docs")).alias("idf"))
    joined = join_broadcasting_hot_keys(
        counts, materialize(idf_table), ["collection", "term"], "df", spread_by="doc_id"
    )
    weight = log_tf(F.col("n")) * F.col("idf")
    return joined.select("collection", "term", "doc_id", weight.alias("tfidf"))


def _count_occurrences(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("term", "doc_id").agg(F.count("*").alias("n"))


def _count_by_term(occurrences: DataFrame) -> DataFrame:
    """Pre-aggregate in chunks, then sum the partial counts after one range-partitioning shuffle.

    Partial counts are materialized so that sampling range boundaries does not rescan the text. Each
    chunk is sorted by term, so its rows compress equally well regardless of the partition count.
    """
    chunk_bytes = _CHUNK_BYTES

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(chunk).group_by(
            ["term", "doc_id"], use_threads=False
        )
        counts = groups.aggregate([([], "count_all")]).select(
            ["term", "doc_id", "count_all"]
        )
        return (
            counts.rename_columns(["term", "doc_id", "n"]).sort_by("term").to_batches()
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= chunk_bytes:
                yield from aggregate_chunk(chunk)
                chunk, n_bytes = [], 0
        if chunk:
            yield from aggregate_chunk(chunk)

    chunk_counts = occurrences.mapInArrow(
        compute_partial_counts, _count_occurrences(occurrences).schema
    )
    partial_counts = materialize(chunk_counts, maxRecordsPerFile=_COUNTS_PER_FILE)
    n_rows = measure_table_size(partial_counts).rows
    max_files = min(1 + n_rows // _SMALL_FILE_ROWS, MAX_PART_FILES)
    n_partitions = min(
        num_partitions_for(partial_counts.sparkSession, n_rows), max_files
    )
    partitioned = partial_counts.repartitionByRange(n_partitions, "term", "doc_id")
    return partitioned.groupBy("term", "doc_id").agg(F.sum("n").alias("n"))


def _count_by_document(corpus: DataFrame) -> DataFrame:
    """Count terms after repartitioning the text, which is smaller than its counts, by document.

    Oversized documents are counted separately, across tasks, to avoid skew.
    """
    doc_sizes = corpus.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    doc_hash = F.xxhash64("doc_id")
    oversized_expr = F.collect_list(
        F.when(F.col("bytes") > TEXT_BYTES_PER_TASK, doc_hash)
    )
    n_bytes, oversized_hashes = doc_sizes.agg(F.sum("bytes"), oversized_expr).first()
    n_partitions = num_partitions_for(
        corpus.sparkSession, n_bytes or 0, TEXT_BYTES_PER_TASK
    )
    partitioned = (
        corpus.select("doc_id", "text")
        .where(~doc_hash.isin(oversized_hashes))
        .repartition(n_partitions, "doc_id")
    )
    counts = _count_occurrences(
        extract_term_occurrences(partitioned.sortWithinPartitions("doc_id"))
    )
    return (
        counts.union(
            _count_occurrences(
                extract_term_occurrences(corpus.where(doc_hash.isin(oversized_hashes)))
            )
        )
        if oversized_hashes
        else counts
    )
