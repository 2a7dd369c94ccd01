"""Test redaction of benchmark passages and per-item contamination reporting."""

from __future__ import annotations

from collections import Counter

from wordloom.llm.decontamination import (
    MatchConfig,
    compute_item_exposure,
    redact_contaminated,
)

# All benchmark items and texts are synthetic.
BENCHMARK_ITEMS = [
    ("count", "one two three four"),
    ("count", "one two three four"),
    ("short", "café 🙂"),
    ("absent", "never seen anywhere"),
    ("blank", None),
    (None, "no id here"),
]
THREE_WORD_MATCHING = MatchConfig(window_words=3, shingle_words=2)
REDACTION_CASES = [
    ("One, TWO\nthree", "[cut]"),
    ("  (one two three four)! Then two_three_four", "  ([cut])! Then [cut]"),
    ("one two café 🙂 three", "one two [cut] three"),
    ("é\x00no id here\x7fone two three\r\n", "é\x00[cut]\r\n"),
    ("one two threeé", "one two threeé"),
    ("x one two three. " * 5000, "x [cut]. " * 5000),
    ("", ""),
    (None, None),
]
SCHEMA = "spans string, doc_id long, text string, node int"


def rows(text_index):
    case_rows = [
        ("own", doc_id, texts[text_index], 7)
        for doc_id, texts in enumerate(REDACTION_CASES)
    ]
    return [
        *case_rows,
        case_rows[0],
        (None, None, REDACTION_CASES[2][text_index], None),
    ]


def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id string, text string")


def test_redacts_only_contaminated_passages(spark):
    docs = spark.createDataFrame(rows(0), SCHEMA)
    redacted_df = redact_contaminated(docs, benchmark(spark), THREE_WORD_MATCHING)
    assert redacted_df.dtypes == docs.dtypes
    assert Counter(map(tuple, redacted_df.collect())) == Counter(rows(1))


def test_exposure_counts_matching_rows_per_item(spark):
    exposure_df = compute_item_exposure(
        spark.createDataFrame(rows(0), SCHEMA), benchmark(spark), THREE_WORD_MATCHING
    )
    expected = [
        ("absent", 0, None),
        ("blank", 0, None),
        ("count", 5, 0),
        ("short", 2, 2),
    ]
    assert sorted(map(tuple, exposure_df.collect())) == expected


def test_handles_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert redact_contaminated(docs, benchmark(spark)).collect() == []
    assert [
        row.n_documents
        for row in compute_item_exposure(docs, benchmark(spark)).collect()
    ] == [0] * 4
