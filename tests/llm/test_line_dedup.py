"""Test line deduplication against brute-force line counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)
from wordloom.llm.line_dedup import (
    LineIndex,
    LineDedupConfig,
    dedup_lines,
    remove_duplicate_lines,
)


def brute_force(rows, config=LineDedupConfig()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= config.min_chars and len(ids) >= config.min_docs
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def corpus():
    rng = Random(4)
    common_lines = [prose(rng, 9) for _ in range(40)] + [
        "é" * 40,
        "É" * 40,
        "🙂" * 39,
        "x" * 39 + " ",
    ]
    transforms = [str, str.upper, " \t{}\r".format, "\xa0{}".format]

    def generate_line():
        variant = rng.choice(transforms)(rng.choice(common_lines))
        return rng.choice(
            [prose(rng, 9), "", common_lines[0], variant, variant, variant]
        )

    rows = [
        (i, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for i in range(-5, 150)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 200)
    rows += [*rows[:9], (None, common_lines[0]), (3, common_lines[0])]
    return [*rows, (300, f"{common_lines[1]}\nok\n" * 20_000)]


@pytest.mark.parametrize("n_batches", [1, 4])
def test_batching_does_not_change_the_result(spark, n_batches):
    rows = corpus()
    assert row_multiset(
        dedup_lines(documents(spark, rows), n_batches=n_batches)
    ) == brute_force(rows)


def test_preserves_extra_columns_with_broadcast_disabled(spark, as_if_large):
    rows = corpus()
    docs = add_conflicting_columns(documents(spark, rows))
    deduped_df = remove_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    extra_values = ("extra",) * (len(docs.columns) - 2)
    assert row_multiset(deduped_df) == Counter(
        (*row[:2], *extra_values) for row in brute_force(rows).elements()
    )


def test_dedup_requires_five_documents_and_max_doc_id_keeps_all_occurrences(spark):
    rare_line, frequent_line = "a" * 40, "b" * 40
    rows = [(i, f"{rare_line}\n{frequent_line}\n{rare_line}") for i in range(4)] + [
        (9, f"{frequent_line}\n {frequent_line.upper()}")
    ]
    expected = [(i, f"{rare_line}\n{rare_line}", 3, 1) for i in range(4)] + [
        (*rows[-1], 2, 0)
    ]
    assert row_multiset(dedup_lines(documents(spark, rows), n_batches=2)) == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_index_appends_compacts_and_resumes(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    config = LineDedupConfig(min_chars=10, min_docs=3)
    rows = corpus()[:120]
    for batch_id in range(3):
        batch_df = documents(spark, rows[batch_id::3])
        LineIndex(spark, index_dir, config).add(batch_id, batch_df)
    index = LineIndex(spark, index_dir, config)
    index.add(2, batch_df)

    assert [level for _, level in index.runs] == [1, 0]
    assert row_multiset(index.clean(documents(spark, rows))) == brute_force(
        rows, config
    )
    assert "Exchange" not in get_physical_plan(index.repeated())
    assert not [
        table for table in spark.catalog.listTables() if "wordloom_run" in table.name
    ]
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, index_dir)


def test_add_skips_lines_already_resolved_as_duplicates(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), LineDedupConfig(min_chars=1, min_docs=2))
    index.add(0, documents(spark, [(8, "common"), (9, "common")]))
    index.add(1, documents(spark, [(1, "common\nnew")]))
    ((compacted_run, _),) = index.runs
    entries_df = spark.read.parquet(str(tmp_path / compacted_run)).select(
        "n_docs", "keeper"
    )
    assert sorted(entries_df.collect()) == [(1, 1), (2, 9)]


def test_prune_removes_only_superseded_runs_written_by_same_instance(spark, tmp_path):
    config = LineDedupConfig(min_chars=1, min_docs=2)
    rows = [(1, "common\nold"), (2, "common\nnew")]
    previous_index = LineIndex(spark, str(tmp_path), config)
    previous_index.add(0, documents(spark, rows[:1]))
    index = LineIndex(spark, str(tmp_path), config)
    index.add(1, documents(spark, rows[1:]))
    assert (
        len(index.superseded()) == 2
        and previous_index.superseded() == index.superseded()
    )

    index.prune()
    assert {run.name for run in tmp_path.glob("run-*")} == {
        *dict(previous_index.runs + index.runs)
    }
    assert row_multiset(index.clean(documents(spark, rows))) == brute_force(
        rows, config
    )
