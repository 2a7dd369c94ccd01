"""Test quality rules against a Python reference and labels. Low-quality examples are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)
from wordloom.llm.quality import assess_quality, filter_by_quality, first_line_violation
from wordloom.llm.queries import document_quality, load

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 200_000,
        prose(rng, 200_000),
        "a b c d e " * 2,
        "x" * 10**6,
    ]
    fragments = ["a", "b", "A", "#|", "é🙂", " ", " ", " ", "\n", "\r", "\xa0"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [prose(rng, rng.randrange(60), vocabulary=3) for _ in range(200)]
    rows = [(None, texts[-1]), *enumerate(texts), *enumerate(texts[:5])]
    quality_df = assess_quality(add_conflicting_columns(documents(spark, rows)))
    expected = Counter(
        (doc_id, *brute_force(text or ""), False) for doc_id, text in rows
    )
    assert (
        row_multiset(
            quality_df.select("doc_id", *METRIC_COLUMNS, F.expr("kept AND base_failed"))
        )
        == expected
    )


def test_reports_first_violated_rule_per_line(spark):
    expected = {
        "A plain sentence, with 5% and a | in it, is fine.": None,
        "It ends early. But then": None,
        "Really?!": None,
        "All rights reserved.": None,
        "  ": None,
        "Home | About us | Contact.": "navigation",
        "Shop » Shoes » Boots": "navigation",
        "This site uses cookies.": "boilerplate",
        "cheap shoes best shoes buy shoes": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today***.": "punctuation",
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        dict(lines_df.select("line", first_line_violation(F.col("line"))).collect())
        == expected
    )


def test_removes_lines_then_drops_documents_exceeding_removal_limit(spark):
    rng = Random(12)
    body = prose(rng, 60)
    menu = " | ".join(prose(rng, 8).split())
    mostly_menu = "\n".join([prose(rng, 12), " | ".join(prose(rng, 40).split())])
    docs = add_conflicting_columns(
        documents(spark, [(1, f"{menu}\n{body}\n"), (2, mostly_menu), (3, None)])
    )
    quality_df = assess_quality(docs).select("doc_id", "n_removed_lines", "reason")
    expected = [(1, 1, None), (2, 1, "lost_too_much"), (3, 0, "too_short")]
    assert sorted(quality_df.collect()) == expected
    assert row_multiset(filter_by_quality(docs)) == row_multiset(
        add_conflicting_columns(documents(spark, [(1, f"{body}\n")]))
    )
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_filter_decisions_match_quality_labels(spark, medium_warehouse):
    labels_df = load(spark, medium_warehouse, "labels")
    quality_df = document_quality(spark, medium_warehouse).join(labels_df, "doc_id")
    by_label = quality_df.where("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_plan_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, small_warehouse
):
    plan = get_physical_plan(filter_by_quality(load(spark, small_warehouse)))
    assert plan.count("regexp_extract_all(coalesce(text") == 2
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
