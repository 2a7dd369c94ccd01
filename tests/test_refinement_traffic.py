"""Test that suggesting related terms does not shuffle the corpus postings."""

from tests import odd_tables
from tests.comparison import assert_matches_sql
from tests.traffic import shuffled_rows
from wordloom.plans import searching


def test_related_terms_does_not_shuffle_postings(spark, tmp_path):
    common_terms = " ".join(f"c{i}" for i in range(40))
    lines = [(f"d{i}", 0, f"{common_terms} s{i % 4}") for i in range(100)]
    tables = {"corpus_lines": lines, "saved_queries": [(1, "s1")]}
    warehouse = odd_tables.write_warehouse(tmp_path, tables)
    with shuffled_rows(spark) as shuffle_row_counts:
        actual = searching.related_terms(spark, warehouse)
        assert_matches_sql(actual, warehouse, searching.RELATED_TERMS_SQL)
    assert max(shuffle_row_counts) < 10 * len(lines)
