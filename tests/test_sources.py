"""Tests for reading directories of text files, and for writing and reading term tables."""

import bz2
import gzip
import random

import pytest

import wordloom
from tests import brute_force
from tests.brute_force import read_output_lines, write_folder
from tests.comparison import assert_rows
from wordloom import filesystem
from wordloom.sources import raw_files, records
from wordloom.sources.folders import DECOMPRESS_SETTING, SKIP_PARTIAL_COPIES_SETTING
from wordloom.sources.outputs import IncompleteOutputError

EDGE_CASE_FILE_NAMES = [
    "A.txt",
    "a.txt",
    "my file",
    "k=v",
    "a+b%20.txt",
    "x#####y",
    "ü[1]{*}?",
    " padded ",
]
EDGE_CASE_FILE_NAMES += ["notes.gz", "a +%20[1].BZ2", "b._COPYING_", "c.zstd"]


@pytest.mark.parametrize("folder_name", ["plain", "odd [1]{a,b} %20 #?=*"])
def test_reads_only_visible_top_level_files(spark, tmp_path, folder_name):
    ignored = ["_hidden", ".hidden", "_k=v", "_metadata", "sub/n.txt", "day=1/n.txt"]
    files = {"empty": "", **dict.fromkeys(EDGE_CASE_FILE_NAMES + ignored, "x")}
    folder = write_folder(tmp_path / folder_name, files)
    assert_rows(
        wordloom.read_corpus(spark, folder + "/"),
        [(name, "x") for name in EDGE_CASE_FILE_NAMES],
    )
    assert (
        wordloom.count_documents(spark, f"file://{folder}")
        == len(EDGE_CASE_FILE_NAMES) + 1
    )


@pytest.mark.parametrize("name", ["a.txt", "ü[1]{*}?", "notes.gz", "b._COPYING_"])
def test_reads_single_file_as_one_document(spark, tmp_path, name):
    path = f"{write_folder(tmp_path, dict.fromkeys(EDGE_CASE_FILE_NAMES, 'x'))}/{name}"
    assert_rows(wordloom.read_corpus(spark, path), [(name, "x")])
    assert wordloom.count_documents(spark, path) == 1


@pytest.mark.parametrize(
    ("pattern", "selected"),
    [
        ("*.txt", ["a.txt", "empty.txt"]),
        ("[aB].???", ["a.txt", "B.TXT"]),
        (
            "{*.txt,a*,old*}",
            ["a.txt", "empty.txt", "old.gz", "old/a.txt", "old/c._COPYING_"],
        ),
        ("{B*,*/*/*}", ["B.TXT", "old/deep/d.txt"]),
        ("*d/", ["old/a.txt", "old/c._COPYING_"]),
        ("{old/*.txt,old/a*,old/c*,old}", ["old/a.txt", "old/c._COPYING_"]),
        ("{old,_hid/*}", ["old/a.txt", "old/c._COPYING_", "_hid/e.txt"]),
    ],
)
def test_glob_selects_files_and_directory_contents(spark, tmp_path, pattern, selected):
    paths = [
        "a.txt",
        "B.TXT",
        "_h.txt",
        "old.gz",
        "old/a.txt",
        "old/c._COPYING_",
        "old/.h",
    ]
    paths += ["old/deep/d.txt", "_hid/e.txt"]
    path = f"{write_folder(tmp_path, {**dict(zip(paths, paths)), 'empty.txt': ''})}/{pattern}"
    lines = [(name.split("/")[-1], name) for name in selected if name != "empty.txt"]
    assert_rows(wordloom.read_corpus(spark, path), lines)
    assert wordloom.count_documents(spark, path) == len(selected)


@pytest.mark.parametrize("name", ["missing", "*.none", "_hidden", "_h*"])
def test_raises_when_input_path_matches_nothing(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        wordloom.read_corpus(
            spark, f"{write_folder(tmp_path, {'_hidden': 'x'})}/{name}"
        )


def test_decompresses_when_enabled(spark, tmp_path, settings):
    settings({DECOMPRESS_SETTING: "true"})
    folder = write_folder(
        tmp_path, {"a.gz": gzip.compress(b"packed"), "b._COPYING_": "plain"}
    )
    assert_rows(
        wordloom.read_corpus(spark, folder),
        [("a.gz", "packed"), ("b._COPYING_", "plain")],
    )


def test_many_directories_use_single_scan_without_per_directory_globs(
    spark, tmp_path, executed, monkeypatch
):
    files = {f"day {i}/{i}.txt": f"line {i}" if i % 10 else "" for i in range(200)}
    pattern = f"{write_folder(tmp_path, files)}/*"
    globs = []
    glob = filesystem._glob
    monkeypatch.setattr(
        filesystem, "_glob", lambda *args: globs.append(args[1]) or glob(*args)
    )
    source = wordloom.TextFiles(spark, pattern)
    plan = executed(source.lines())
    assert plan.count("FileScan") == 1 and "Arrow" not in plan
    assert_rows(
        source.lines(), [(f"{i}.txt", f"line {i}") for i in range(200) if i % 10]
    )
    assert (
        source.n_docs == 200
        and len(globs) == 2
        and not any("day" in path for path in globs)
    )

    write_folder(
        tmp_path, {"day 7/b._COPYING_": "x", "day 8/notes.gz": "y", "day 9/_h.gz": "z"}
    )
    source = wordloom.TextFiles(spark, pattern)
    assert source.n_docs == source.files().count() == 202
    assert_rows(
        source.lines().where("length(text) = 1"),
        [("b._COPYING_", "x"), ("notes.gz", "y")],
    )


@pytest.mark.parametrize("depth", [2, 99])
def test_name_depth_includes_parent_directories_in_doc_id(
    spark, tmp_path, executed, depth
):
    paths = [
        f"{folder}/{name}"
        for folder in ("k=1", "é +%41 [2]")
        for name in EDGE_CASE_FILE_NAMES
    ]
    pattern = f"{write_folder(tmp_path, dict(zip(paths, paths)))}/*"
    source = wordloom.TextFiles(spark, pattern, name_depth=depth)
    doc_ids = ["/".join((tmp_path / path).parts[1:][-depth:]) for path in paths]
    assert_rows(source.lines(), zip(doc_ids, paths))
    assert_rows(source.files().select("doc_id"), zip(doc_ids))
    assert executed(source.lines()).count("FileScan") == 1


def test_count_and_read_use_same_file_listing(spark, tmp_path, settings):
    settings({"spark.sql.files.ignoreMissingFiles": "true"})
    initial_files = {"a +%": "x", "empty": "", "notes.gz": "y", "b._COPYING_": "z"}
    source = wordloom.TextFiles(spark, write_folder(tmp_path, initial_files))
    write_folder(tmp_path, {f"late {name}": "late" for name in initial_files})
    assert source.n_docs == len(initial_files)
    assert sorted(row.doc_id for row in source.files().collect()) == sorted(
        initial_files
    )
    assert_rows(source.lines(), [entry for entry in initial_files.items() if entry[1]])
    (tmp_path / "a +%").unlink()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        source.lines().collect()


def test_skips_partial_copies_when_enabled(spark, tmp_path, settings, monkeypatch):
    settings({SKIP_PARTIAL_COPIES_SETTING: "true"})
    monkeypatch.setattr(filesystem, "_glob", None)
    source = wordloom.TextFiles(
        spark, write_folder(tmp_path, {"a": "x", "b._COPYING_": "y"})
    )
    assert (source.n_docs, source.lines().collect()) == (1, [("a", "x")])


def test_preserves_line_order_across_splits(spark, tmp_path, settings, monkeypatch):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 100)
    numbers = list(map(str, range(300)))
    folder = write_folder(tmp_path, dict.fromkeys(["a", "b.gz"], "\n".join(numbers)))
    lines = wordloom.TextFiles(spark, folder).ordered_lines().collect()
    assert [row.text for row in sorted(lines)] == numbers * 2


def test_compressed_and_uncompressed_files_yield_same_lines(spark, tmp_path, executed):
    contents = {"marked": b"\xef\xbb\xbfa\r\nb\rcaf\xe9\n", "empty": b""}
    codecs = {"gz": gzip.compress, "bz2": bz2.compress, "txt": bytes}
    files = {
        f"{n}.{ext}": codec(c)
        for n, c in contents.items()
        for ext, codec in codecs.items()
    }
    files |= {
        f"joined.{ext}": codec(b"a\nb") + codec(b"c") for ext, codec in codecs.items()
    }
    source = wordloom.TextFiles(spark, write_folder(tmp_path, files), decompress=True)
    lines = [("marked", "a"), ("marked", "b"), ("marked", "caf\ufffd")]
    lines += [("joined", "a"), ("joined", "bc")]
    assert_rows(
        source.lines(), [(f"{n}.{ext}", line) for n, line in lines for ext in codecs]
    )
    assert source.n_docs == 9 and "Arrow" not in executed(source.lines())


def test_warns_when_compressed_file_is_read_as_text(spark, tmp_path, caplog):
    wordloom.read_corpus(spark, write_folder(tmp_path, {"notes.gz": "plain"}))
    assert not caplog.messages
    wordloom.read_corpus(
        spark, write_folder(tmp_path, {"real.gz": gzip.compress(b"x")})
    )
    assert "1 compressed files" in caplog.text


def test_byte_range_reader_matches_text_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 7)
    monkeypatch.setattr(raw_files, "_PEEK_BYTES", 3)
    # Synthetic bytes covering every line ending and some invalid UTF-8.
    chunks = [b"\r", b"\n", b"\r\n", b"a", b"word word word", "é".encode(), b"\xe9"]
    content = (
        b"\xef\xbb\xbf" + b"".join(random.Random(5).choices(chunks, k=600)) + b"\r"
    )
    corpus = wordloom.read_corpus(
        spark, write_folder(tmp_path, {"a": content, "a.gz": content})
    )
    plain, ranged = (
        corpus.where(corpus.doc_id == name).select("text") for name in ("a", "a.gz")
    )
    assert_rows(ranged, plain.collect())


def test_empty_directory_yields_empty_corpus(spark, tmp_path):
    assert_rows(wordloom.read_corpus(spark, str(tmp_path)), [])
    assert wordloom.count_documents(spark, str(tmp_path)) == 0


def test_handles_mixed_line_endings(spark, tmp_path):
    folder = write_folder(tmp_path, {"f": "﻿ x y\r\nz\rw\n\nw\n", "mark": "﻿"})
    lines = [("f", line) for line in (" x y", "z", "w", "", "w")]
    assert_rows(wordloom.read_corpus(spark, folder), lines)


def test_invalid_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic byte strings, nearly all of which are invalid UTF-8.
    rng = random.Random(4)
    alphabet = b"a \x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf4\xf5\xff"
    lines = [bytes(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(3000)]
    corpus = wordloom.read_corpus(
        spark, write_folder(tmp_path, {"f": b"\n".join(lines)})
    )
    assert [row.text for row in corpus.collect()] == [
        x.decode(errors="replace") for x in lines
    ]


def test_malformed_records_are_skipped(spark, tmp_path):
    # The malformed records are synthetic.
    invalid = [
        "",
        "no separator",
        "#####",
        "x#####a",
        "x#####a\tabc",
        "x#####a  1.0",
        "#####a\t1",
    ]
    invalid += [
        "x#####a\tNaN",
        "x#####a\t1e999",
        "x#####a\t1,5",
        "x#####a\t1f",
        "x#y#####a\t1",
    ]
    valid = {
        "Word#####A.txt\t1.5": ("word", "A.txt", 1.5),
        " x#####a.txt\t1.0E-4 \t": ("x", "a.txt", 0.0001),
        "x#####report 2\t1": ("x", "report 2", 1.0),
        "x#####k=v\t-.5": ("x", "k=v", -0.5),
        "x#####a#####b\t0": ("x", "a#####b", 0.0),
        "É######a\tb\t2.": ("é", "#a\tb", 2.0),
    }
    folder = write_folder(tmp_path, {"part-0": "\n".join([*invalid, *valid])})
    assert_rows(wordloom.read_tf_table(spark, folder), valid.values())
    lowercased = [(term, name.lower(), value) for term, name, value in valid.values()]
    assert_rows(wordloom.read_index(spark, folder, fold_doc_id=True), lowercased)


def test_records_and_scores_round_trip_exactly(spark, tmp_path):
    values = [0.1 + 0.2, 1e-300, 1 / 3, 1e22, 0.0, 2.5, 5e-324, 123456789.125]
    rows = [("café", name, value) for name, value in zip(EDGE_CASE_FILE_NAMES, values)]
    df = brute_force.table(spark, "term doc_id score", rows)
    wordloom.write_term_table(df, str(tmp_path / "index"), "score")
    wordloom.write_scores(df, str(tmp_path / "scores"))
    assert_rows(wordloom.read_index(spark, str(tmp_path / "index")), rows, tolerance=0)
    scores = records.read_scores(spark, str(tmp_path / "scores"))
    assert_rows(scores, [row[1:] for row in rows], tolerance=0)


def test_part_files_are_globally_sorted_in_byte_order(
    spark, tmp_path, as_if_large, settings
):
    rows = [
        (term, doc, 1)
        for term in ("a", "a_", "aé", "aｚ", "a𠀂")
        for doc in range(5, 40)
    ]
    wordloom.write_term_table(
        brute_force.table(spark, "term doc_id n", rows), str(tmp_path), "n"
    )
    expected = [
        f"{t}#####{d}\t1" for t, d in sorted((term, str(doc)) for term, doc, _ in rows)
    ]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == expected
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    assert_rows(records.read_listing(spark, str(tmp_path)), enumerate(expected, 1))


def test_read_table_requires_success_marker(spark, tmp_path):
    wordloom.write_by_term(
        brute_force.table(spark, "term doc_id", [("a", 1)]), str(tmp_path)
    )
    assert dict(wordloom.read_table(spark, str(tmp_path)).dtypes)["doc_id"] == "bigint"
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteOutputError):
        wordloom.read_table(spark, str(tmp_path))
