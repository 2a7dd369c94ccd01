"""Group the index by term into posting lists, bounded posting blocks and champion lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.lists import concat_ordered
from wordloom.operators.weights import document_frequency
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ordering import with_row_number
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize, measure_table_size

BLOCK_SIZE = 10_000


def build_posting_blocks(tf: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split each term's ``(doc_id, tf)`` posting list into ``(term, block, postings)`` rows.

    Blocks are numbered from 0 and hold ``block_size`` postings, with the remainder in the last
    block. Postings are in document order within and across blocks. Row and task sizes do not grow
    with the corpus, so serve from this layout when a common term's list would not fit in one row.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, got {block_size}")
    short_lists, long_list_blocks = _split_postings_by_length(tf, block_size)
    blocks = short_lists.select(
        "term", F.lit(0).cast("long").alias("block"), "postings"
    )
    return blocks if long_list_blocks is None else blocks.unionByName(long_list_blocks)


def inverted_index(tf: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return ``(term, df, postings)`` with each term's ``(doc_id, tf)`` list in document order.

    Long lists are sorted and collected in blocks across the cluster and concatenated at the end.
    Each list must still fit in one row, which Spark limits to 2 GB. ``build_posting_blocks`` has
    no such limit, and nothing else in the library depends on full lists.
    """
    posting_lists, long_list_blocks = _split_postings_by_length(tf, block_size)
    if long_list_blocks is not None:
        posting_lists = posting_lists.unionByName(
            long_list_blocks.groupBy("term").agg(concat_ordered("postings", by="block"))
        )
    return posting_lists.select(
        "term", F.size("postings").cast("long").alias("df"), "postings"
    )


def champion_lists(index: DataFrame, size: int = 20, by: str = "n") -> DataFrame:
    """Return each term's top ``size`` postings with their ``rank``, as a small first-tier index."""
    return top_k(index, "term", by, "doc_id", size)


def _split_postings_by_length(
    tf: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the lists that fit in one block, and the blocks of longer lists (or ``None``)."""
    tf = materialize(tf)
    common_terms = materialize(
        document_frequency(tf).where(F.col("df") > block_size).select("term")
    )
    if not measure_table_size(common_terms).rows:
        return tf.groupBy("term").agg(_packed()), None

    rare_tf = skew_join(tf, common_terms, "term", "left_anti", spread_by="doc_id")
    common_tf = skew_join(
        tf, common_terms, "term", "left_semi", spread_by="doc_id", reused=True
    )
    numbered = with_row_number(common_tf, ["doc_id"], "place", within="term")
    block = F.expr(f"place div {block_size}").alias("block")
    return rare_tf.groupBy("term").agg(_packed()), numbered.groupBy("term", block).agg(
        _packed()
    )


def _packed() -> Column:
    return F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
