"""Test the built-in queries against their reference SQL, and the pipeline end to end."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, add_conflicting_columns
from wordloom.llm import queries
from wordloom.scaling.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SQL_BY_QUERY = {
    queries.repeated_lines: queries.REPEATED_LINES_SQL,
    queries.similar_documents: queries.SIMILAR_DOCUMENTS_SQL,
    queries.document_quality: queries.DOCUMENT_QUALITY_SQL,
    queries.similar_embeddings: queries.SIMILAR_EMBEDDINGS_SQL,
    queries.contaminated_documents: queries.CONTAMINATED_DOCUMENTS_SQL,
    queries.best_documents_per_item: queries.BEST_DOCUMENTS_PER_ITEM_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_warehouse, query):
    assert_matches_sql(
        query(spark, medium_warehouse), medium_warehouse, SQL_BY_QUERY[query]
    )


def test_each_stage_returns_expected_rows_and_preserves_clean_documents(spark):
    rng = Random(17)

    def generate_line(n_words, syllables=("ka", "mo", "ri", "tu", "sen", "la", "po")):
        return (
            " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words)) + "."
        )

    # Both languages and the low-quality documents are synthetic.
    clean = [(i, generate_line(60), "aa") for i in range(15)] + [
        (15, generate_line(100_000), None)
    ]
    clean += [
        (i, generate_line(60, ("zy", "qué", "bah", "wüf", "dex")), "bb")
        for i in range(20, 35)
    ]
    banner = generate_line(55)
    base = generate_line(200)
    low_quality = [(100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (120, "buy " * 50, "aa")
    ]
    unknown_lang = [(130, generate_line(40, ("ж", "щи", "ды", "ю", "фэ")), None)]
    with_banner = [(140 + i, f"{banner}\n{generate_line(60)}", "aa") for i in range(6)]
    duplicates = [(150, base, "aa")] * 2 + [
        (151, base + " kamo.", "aa"),
        (None, base, "aa"),
    ]
    mostly_banner = [(135, banner, "aa"), (136, f"{banner}\n{generate_line(9)}", "aa")]
    all_rows = (
        clean + low_quality + unknown_lang + mostly_banner + with_banner + duplicates
    )
    input_rows = [(*row, None, len(row[1] or "")) for row in all_rows]
    docs = add_conflicting_columns(spark.createDataFrame(input_rows, SCHEMA))

    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()

    def get_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    assert get_ids(results["quality_rules"]) == get_ids(
        clean + unknown_lang + mostly_banner + with_banner + duplicates
    )
    assert get_ids(results["language_id"]) == get_ids(
        clean + mostly_banner + with_banner + duplicates
    )
    assert get_ids(results["line_dedup"]) == get_ids(clean + with_banner + duplicates)
    assert [row.doc_id for row in results["line_dedup"] if banner in row.text] == [145]
    deduped_rows = results["near_duplicates"]
    assert get_ids(deduped_rows) == get_ids(clean + with_banner + duplicates[:1])
    assert set(clean) <= {row[:3] for row in deduped_rows} and all(
        r.n_chars == len(r.text) for r in deduped_rows
    )
    assert get_ids(row for row in results["packing"] if row.start == 0) == get_ids(
        deduped_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
