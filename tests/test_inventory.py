"""Test the inventory job, which profiles input files before indexing."""

import gzip

from tests import brute_force
from tests.brute_force import write_folder
from tests.comparison import assert_rows
from wordloom import TextFiles, read_table
from wordloom.jobs.inventory import (
    InventoryTotals,
    compute_document_sizes,
    run_inventory,
)

FILES = {
    "may/log": "a b b\r\n\n42\n",
    "june/log": "A c",
    "june/empty": "",
    "june/notes.gz": "x y\rx",
    "june/upload._COPYING_": "7",
    "june/_hidden": "z",
}


def test_document_sizes_match_brute_force_counts(spark):
    texts = {
        **brute_force.generate_topic_texts(30),
        "lines": "a a\n\nb\n1",
        "long": "ab c " * 50_000,
    }
    files = brute_force.table(spark, "doc_id", zip([*texts, "lines", "no lines"]))
    expected = [("no lines", 1, 0, 0, 0)]
    for name, text in texts.items():
        terms = brute_force.terms(text)
        n_lines = (text or "").count("\n") + 1
        expected.append(
            (name, 1 + (name == "lines"), n_lines, len(terms), len(set(terms)))
        )
    assert_rows(
        compute_document_sizes(files, brute_force.corpus(spark, texts)), expected
    )


def test_reports_name_collisions_unless_resolved_by_name_depth(spark, tmp_path, caplog):
    pattern = f"{write_folder(tmp_path / 'in', FILES)}/*"
    output = str(tmp_path / "out")
    assert run_inventory(spark, pattern, output, name_depth=2) == InventoryTotals(
        5, 5, 0, 2, 6
    )
    assert "several files" not in caplog.text

    assert run_inventory(spark, pattern, output) == InventoryTotals(5, 4, 1, 2, 5)
    assert "several files" in caplog.text
    rows = [("log", 2, 4, 5, 3), ("empty", 1, 0, 0, 0), ("notes.gz", 1, 2, 3, 2)]
    assert_rows(read_table(spark, output), [*rows, ("upload._COPYING_", 1, 1, 0, 0)])


def test_computes_decompressed_document_sizes_in_one_scan(spark, tmp_path, executed):
    folder = write_folder(
        tmp_path, {"a.gz": gzip.compress(b"x y\nx"), "b.gz": gzip.compress(b"")}
    )
    source = TextFiles(spark, folder, decompress=True)
    sizes = compute_document_sizes(source.files(), source.lines())
    assert_rows(sizes, [("a.gz", 1, 2, 3, 2), ("b.gz", 1, 0, 0, 0)])
    plan = executed(sizes)
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Arrow" not in plan


def test_empty_folder_returns_zero_totals(spark, tmp_path):
    folder = write_folder(tmp_path / "in", {})
    assert run_inventory(spark, folder, str(tmp_path / "out")) == InventoryTotals(
        0, 0, 0, 0, 0
    )
