"""Read and write text records: ``term#####document<TAB>value`` and ``document<TAB>score``.

This is an interchange format for other tools. ``wordloom.sources.tables`` stores the same data in
typed columns, which is more compact and lets a search skip most of the index.

Part files written with ``compress`` are detected automatically, so ``decompress`` is not required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions import records
from wordloom.scaling.joins import get_shuffle_partitions
from wordloom.scaling.ordering import with_row_number
from wordloom.sources import raw_files
from wordloom.sources.folders import TextFiles, read_corpus, scan_lines
from wordloom.sources.outputs import create_output_writer

_COMPRESSED_PARTS_GLOB = "part-*.txt.gz"


def parse_records(
    lines: DataFrame, value_col: str, record_col: str = "record"
) -> DataFrame:
    """Parse ``record_col`` into ``term``, ``doc_id`` and ``value_col``, dropping invalid lines.

    The term is the lowercased text before the first ``#``. The document ID extends from the key
    separator to the last tab, so it may contain either delimiter. The term and document ID must be
    non-empty, and the value must be a finite number.
    """
    valid_df = _with_parsed_fields(lines, record_col).where(F.col("_value").isNotNull())
    other_cols = [name for name in lines.columns if name != record_col]
    return valid_df.select(
        "term", "doc_id", F.col("_value").alias(value_col), *other_cols
    )


def get_invalid_records(lines: DataFrame, record_col: str = "record") -> DataFrame:
    """Return the lines that ``parse_records`` drops, unchanged."""
    return (
        _with_parsed_fields(lines, record_col)
        .where(F.col("_value").isNull())
        .select(*lines.columns)
    )


def read_term_table(
    spark: SparkSession,
    folder: str,
    value_col: str,
    fold_doc_id: bool = False,
    decompress: bool | None = None,
) -> DataFrame:
    """Read valid records as ``(term, doc_id, value_col)``, without deduplicating.

    Terms are always lowercased. Document IDs are lowercased only if ``fold_doc_id`` is set.
    """
    decompress = _resolve_decompress(spark, folder, decompress)
    df = parse_records(
        read_corpus(spark, folder, decompress).select("text"), value_col, "text"
    )
    return df.withColumn("doc_id", F.lower("doc_id")) if fold_doc_id else df


def read_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read term counts as ``(term, doc_id, n)``."""
    return read_term_table(spark, folder, "n").withColumn("n", F.col("n").cast("long"))


def read_tf_table(
    spark: SparkSession,
    folder: str,
    fold_doc_id: bool = False,
    decompress: bool | None = None,
) -> DataFrame:
    """Read term frequencies as ``(term, doc_id, tf)``."""
    return read_term_table(spark, folder, "tf", fold_doc_id, decompress)


def read_index(
    spark: SparkSession,
    folder: str,
    fold_doc_id: bool = False,
    decompress: bool | None = None,
) -> DataFrame:
    """Read a text-format index as ``(term, doc_id, tfidf)``."""
    return read_term_table(spark, folder, "tfidf", fold_doc_id, decompress)


def read_term_table_in_order(
    spark: SparkSession, folder: str, value_col: str
) -> DataFrame | None:
    """Like ``read_term_table``, but preserve record order, with one part file per partition.

    Return ``None`` if the folder requires Spark's built-in reader, which does not preserve order.
    """
    if not (part_files := _list_text_part_files(spark, folder)):
        return None
    return parse_records(
        raw_files.read_aligned_lines(spark, {"record": part_files}), value_col
    )


def read_tf_and_index(
    spark: SparkSession, tf_folder: str, index_folder: str
) -> DataFrame:
    """Read and join the two outputs of an index build as ``(term, doc_id, tf, tfidf)``.

    If the join keys in both folders match line by line, the join avoids a shuffle.
    """
    tf_files = _list_text_part_files(spark, tf_folder)
    index_files = _list_text_part_files(spark, index_folder)
    if tf_files and len(tf_files) == len(index_files):
        lines = raw_files.read_aligned_lines(
            spark, {"record": tf_files, "weighted": index_files}
        )
        if not lines.where(
            ~_extract_record_key("record").eqNullSafe(_extract_record_key("weighted"))
        ).count():
            tf = parse_records(lines, "tf").select("tf", "weighted")
            return parse_records(tf, "tfidf", "weighted").select(
                "term", "doc_id", "tf", "tfidf"
            )
    return read_tf_table(spark, tf_folder).join(
        read_index(spark, index_folder), ["term", "doc_id"]
    )


def read_archive(
    spark: SparkSession, folder: str, decompress: bool | None = None
) -> DataFrame:
    """Read every raw line with its source file and offset as ``(shard, line_offset, record)``."""
    lines = TextFiles(
        spark, folder, _resolve_decompress(spark, folder, decompress)
    ).ordered_lines()
    return lines.toDF("shard", "line_offset", "record")


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read search results written by ``write_scores`` as ``(doc_id, score)``."""
    score = F.substring_index("value", records.VALUE_SEPARATOR, -1)
    doc_id_length = F.length("value") - F.length(score) - len(records.VALUE_SEPARATOR)
    return scan_lines(spark, folder).select(
        F.left("value", doc_id_length).alias("doc_id"),
        score.cast("double").alias("score"),
    )


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines as ``(position, record)``, numbered from 1 across files sorted by name."""
    lines = scan_lines(spark, folder).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("record"),
    )
    sort_cols = ["file_name", "file_block_start", "read_order"]
    return with_row_number(lines, sort_cols, "position", start=1).select(
        "position", "record"
    )


def order_by_key(df: DataFrame) -> DataFrame:
    """Sort by ``term`` (if present) and then ``doc_id``, comparing both as UTF-8 bytes.

    Range partitioning uses both columns, so a very common term is split across partitions.
    """
    sort_cols = [
        F.col(name).cast("string") for name in ("term", "doc_id") if name in df.columns
    ]
    if get_shuffle_partitions(df.sparkSession) > records.MAX_PART_FILES:
        return df.repartitionByRange(
            records.MAX_PART_FILES, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return df.orderBy(*sort_cols)


def write_term_table(
    df: DataFrame,
    folder: str,
    value_col: str,
    mode: str = "overwrite",
    presorted: bool = False,
    compress: bool = False,
) -> None:
    """Write counts, frequencies or weights as text records, globally sorted across part files.

    Set ``presorted`` if the rows are already partitioned and sorted as by ``order_by_key``. Set
    ``compress`` to gzip the output.
    """
    line = records.format_record(F.col("term"), F.col("doc_id"), F.col(value_col))
    output_df = df.select("term", "doc_id", value_col)
    _write_lines(
        output_df if presorted else order_by_key(output_df),
        line,
        folder,
        mode,
        compress,
    )


def write_scores(scores: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write search results sorted by ``doc_id``."""
    line = records.format_score(F.col("doc_id"), F.col("score"))
    _write_lines(order_by_key(scores.select("doc_id", "score")), line, folder, mode)


def _with_parsed_fields(lines: DataFrame, record_col: str) -> DataFrame:
    """Add ``term``, ``doc_id`` and ``_value`` columns. ``_value`` is null for invalid records."""
    line, head, tail, middle = map(F.col, ("_line", "_head", "_tail", "_middle"))
    separator = records.KEY_SEPARATOR
    middle_length = (
        F.length(line) - F.length(head) - F.length(tail) - len(records.VALUE_SEPARATOR)
    )
    has_key = (head != "") & middle.startswith(separator) & (middle != separator)
    fields = F.struct(
        F.lower(head).alias("term"),
        F.substr(middle, F.lit(len(separator) + 1)).alias("doc_id"),
        F.when(has_key, F.col("_number")).alias("_value"),
    )
    return (
        lines.withColumn("_line", records.trim_record(F.col(record_col)))
        .withColumn("_head", F.substring_index(line, separator[0], 1))
        .withColumn("_tail", F.substring_index(line, records.VALUE_SEPARATOR, -1))
        .withColumn("_middle", line.substr(F.length(head) + 1, middle_length))
        .withColumn("_number", records.parse_finite_number(tail))
        # The generator blocks predicate pushdown, which would cause each line to be parsed twice.
        .select(*lines.columns, F.inline(F.array(fields)))
    )


def _extract_record_key(record_col: str) -> Column:
    """Return the bytes of a record that precede its value."""
    value = F.substring_index(record_col, records.VALUE_SEPARATOR, -1)
    n_bytes = F.octet_length(record_col) - F.octet_length(value)
    return F.substring(F.col(record_col).cast("binary"), 1, n_bytes)


def _resolve_decompress(
    spark: SparkSession, path: str, decompress: bool | None
) -> bool | None:
    """Return ``decompress`` if set, ``True`` if ``path`` matches gzip part files, else ``None``."""
    if decompress is not None:
        return decompress
    pattern = filesystem.escape_glob(path) if filesystem.exists(spark, path) else path
    for file_glob in (filesystem.join(pattern, "*"), pattern):
        part_files = filesystem.list_matching_files(
            spark, file_glob, _COMPRESSED_PARTS_GLOB
        )
        if part_files and filesystem.starts_with(
            spark, part_files[0], raw_files.GZIP_MAGIC_BYTES
        ):
            return True
    return None


def _list_text_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file paths, or ``[]`` unless all are text files that tasks can open."""
    part_files = sorted(
        filesystem.list_matching_files(
            spark, f"{filesystem.escape_glob(folder)}/*", "[^_.]*"
        )
    )
    all_text = part_files and all(
        path.endswith((".txt", ".txt.gz")) for path in part_files
    )
    return part_files if all_text and raw_files.can_read(part_files[0]) else []


def _write_lines(
    df: DataFrame, line: Column, folder: str, mode: str, compress: bool = False
) -> None:
    writer = create_output_writer(df.select(line), folder, mode)
    writer.option("maxRecordsPerFile", 0).text(
        folder, compression="gzip" if compress else None
    )
