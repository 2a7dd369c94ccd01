"""Tests for sliced joins, which partition their output by a downstream aggregation key."""

from tests.comparison import assert_rows
from tests.traffic import shuffled_rows
from wordloom.scaling.joins import join_in_slices


def test_sliced_join_shuffles_one_partial_aggregate_per_group(spark, as_if_large):
    postings = spark.range(12 * 50).selectExpr("id div 50 AS doc_id", "id % 50 AS term")
    queries = spark.range(12 * 60).selectExpr(
        "id div 60 AS doc_id", "id % 60 AS query_id"
    )
    expected = [(query, term, 12) for query in range(60) for term in range(50)]
    with shuffled_rows(spark) as shuffle_counts:
        joined = join_in_slices(postings, queries, "doc_id", slice_by="term")
        assert_rows(joined.groupBy("query_id", "term").count(), expected)
    assert max(shuffle_counts) == len(expected)
