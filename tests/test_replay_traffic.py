"""Batch queries against a large index do not produce one row per match."""

from tests.comparison import assert_rows
from tests.traffic import shuffled_rows
from wordloom.operators.top_matches import search_top_k
from wordloom.scaling.scratch import materialize


def test_top_k_on_large_index_avoids_aggregation(spark, executed):
    index = spark.range(300_000).selectExpr(
        "concat('w', id % 30) AS term",
        "id div 30 AS doc_id",
        "double(id div 30) AS tfidf",
    )
    terms = spark.range(100).selectExpr(
        "id div 2 AS query_id", "concat('w', id % 7) AS term"
    )
    with shuffled_rows(spark) as shuffle_counts:
        results = search_top_k(index, materialize(terms), k=2)
        assert "Aggregate" not in executed(results)
    assert_rows(
        results, [(q, 10_000 - r, 2e4 - 2 * r, r) for q in range(50) for r in (1, 2)]
    )
    assert max(shuffle_counts) < 71_000
