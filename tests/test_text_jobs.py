"""End-to-end CLI tests for the text indexing jobs."""

import bz2
import gzip
import io
import math

import pytest

from tests import brute_force
from tests.brute_force import read_output_lines, write_folder
from tests.comparison import assert_rows, assert_same_rows
from wordloom import cli, read_table

TEXTS = {
    "A.txt": "b a a\na",
    "a.txt": "b é2 café",
    "k=v #####": "B c",
    "empty": "",
    "n": "42",
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to ``tmp_path/name``; ``@in`` holds the corpus."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_folder(tmp_path / "in", TEXTS)
    return lambda command, *args: cli.main(
        [*command.replace("@", f"{tmp_path}/").split(), *args]
    )


def assert_records(folder, expected):
    keys, values = zip(*(line.rsplit("\t", 1) for line in read_output_lines(folder)))
    sorted_keys = sorted(expected)
    assert list(keys) == [
        key if isinstance(key, str) else "#####".join(key) for key in sorted_keys
    ]
    assert_same_rows(
        enumerate(map(float, values)), enumerate(expected[key] for key in sorted_keys)
    )


def expected_term_frequencies(log_fn):
    return {key: 1 + log_fn(n) for key, n in brute_force.term_counts(TEXTS).items()}


def list_part_files(folder):
    return sorted(path.name for path in folder.glob("part-*"))


def test_word_count_overwrites_existing_output(run, tmp_path):
    write_folder(tmp_path / "out", {"part-old": "old#####old\t9"})
    assert run("word-count @in @out") == 0
    assert read_output_lines(tmp_path / "out")[:2] == [
        "a#####A.txt\t3",
        "b#####A.txt\t1",
    ]
    assert_records(tmp_path / "out", brute_force.term_counts(TEXTS))


def test_jobs_accept_single_file_or_glob(run, tmp_path):
    assert run("tfidf @in/A.txt @tf @index") == 0
    assert_records(tmp_path / "index", brute_force.index({"A.txt": TEXTS["A.txt"]}))
    assert run("tfidf @in/{?.txt,e*} @tf @index") == 0
    weights = brute_force.index(
        {name: TEXTS[name] for name in ("A.txt", "a.txt", "empty")}
    )
    assert_records(tmp_path / "index", weights)
    (part_file,) = list_part_files(tmp_path / "index")
    for index_path in (f"index/{part_file}", "ind*/part-*", "ind?x"):
        assert run(f"search @{index_path} @out b --keep-case") == 0
        assert_records(tmp_path / "out", brute_force.scores(weights, "b"))


def test_name_depth_disambiguates_duplicate_base_names(run, tmp_path):
    texts = {"may/log": "a b b", "june/log": "a c", "june/empty": ""}
    write_folder(tmp_path / "months", texts)
    assert run("tfidf @months/* @tf @index") == 0
    assert_records(
        tmp_path / "index", brute_force.index({"log": "a b b a c"}, n_docs=3)
    )
    # Resuming must not reuse the previous run's term frequencies, which are keyed by base name.
    assert run("tfidf @months/* @tf @index --name-depth 2 --resume") == 0
    assert_records(tmp_path / "index", brute_force.index(texts))
    assert run("search @index @out", "a b") == 0
    assert_records(
        tmp_path / "out", brute_force.scores(brute_force.index(texts), "a b")
    )
    assert run("word-count @months/* @out --name-depth 0") == 1


def test_inventory_includes_files_without_terms(spark, run, tmp_path):
    assert run("inventory @in @out") == 0
    expected = [
        (name, len(set(brute_force.terms(text)))) for name, text in TEXTS.items()
    ]
    assert_rows(
        read_table(spark, str(tmp_path / "out")).select("doc_id", "n_terms"), expected
    )
    assert run("inventory @in @in/out") == 1


def test_does_not_overwrite_folder_with_unrelated_files(run, tmp_path):
    write_folder(tmp_path / "out", {"part-0": "", "thesis.tex": "years of work"})
    assert run("word-count @in @out") == 1
    assert (tmp_path / "out/thesis.tex").exists()


def test_term_frequency_uses_natural_log(run, tmp_path):
    assert run("term-frequency @in @out") == 0
    assert_records(tmp_path / "out", expected_term_frequencies(math.log))


@pytest.mark.parametrize(("option", "n_docs"), [("", 5), ("--documents 40", 40)])
def test_tfidf_writes_both_stages(run, tmp_path, option, n_docs):
    assert run(f"tfidf @in @tf @index {option}") == 0
    assert_records(tmp_path / "tf", expected_term_frequencies(math.log10))
    assert_records(tmp_path / "index", brute_force.index(TEXTS, n_docs))


def test_all_command_runs_every_stage(run, tmp_path):
    assert run("all @in @out", "B, café") == 0
    weights = brute_force.index(TEXTS)
    assert_records(tmp_path / "out/counts", brute_force.term_counts(TEXTS))
    assert_records(tmp_path / "out/tf_ln", expected_term_frequencies(math.log))
    assert_records(tmp_path / "out/tf_log10", expected_term_frequencies(math.log10))
    assert_records(tmp_path / "out/tfidf", weights)
    assert_records(tmp_path / "out/scores", brute_force.scores(weights, "b café"))


def test_search_lowercases_doc_ids_unless_keep_case_is_set(run, tmp_path, monkeypatch):
    lines = "x#####A\t1\nx#####a\t2\nX#####a\t4\ny#####b\t0\nxy#####c\t8"
    write_folder(tmp_path / "index", {"part-0": lines, "_SUCCESS": ""})
    monkeypatch.setattr("sys.stdin", io.StringIO("y X x\nxy\n"))
    assert run("search @index @out") == 0
    assert read_output_lines(tmp_path / "out") == ["a\t7.0", "b\t0.0"]
    assert run("search @index @out x --keep-case") == 0
    assert read_output_lines(tmp_path / "out") == ["A\t1.0", "a\t6.0"]
    assert run("search @index @out", "") == 0
    assert read_output_lines(tmp_path / "out") == []


def test_search_batch_supports_text_index(spark, run, tmp_path):
    write_folder(
        tmp_path / "index", {"part-0": "x#####A\t1\ny#####A\t2", "_SUCCESS": ""}
    )
    brute_force.create_queries_df(spark, ["x y", "y", "z"]).write.parquet(
        str(tmp_path / "asked")
    )
    assert run("search-batch @index @asked @out --text-col text") == 0
    assert_rows(
        read_table(spark, str(tmp_path / "out")), [(0, "A", 3.0), (1, "A", 2.0)]
    )


def test_watch_builds_searchable_index(run, tmp_path):
    assert run("watch @in @store --once") == 0
    assert run("search @store @out", "b café") == 0
    assert_records(
        tmp_path / "out", brute_force.scores(brute_force.index(TEXTS), "b café")
    )


def test_all_jobs_accept_compressed_input(spark, run, tmp_path):
    texts = {"a.gz": "x y x", "b.bz2": "y", "c.txt": "z", "empty.gz": ""}
    compressors = {"gz": gzip.compress, "bz2": bz2.compress, "txt": bytes}
    files = {
        name: compressors[name.split(".")[1]](text.encode())
        for name, text in texts.items()
    }
    write_folder(tmp_path / "packed", files)
    weights = brute_force.index(texts)
    counts = brute_force.term_counts(texts)
    assert run("word-count @packed @out --decompress") == 0
    assert_records(tmp_path / "out", counts)
    assert run("term-frequency @packed @out --decompress") == 0
    assert_records(
        tmp_path / "out", {key: 1 + math.log(n) for key, n in counts.items()}
    )
    assert run("tfidf @packed @tf @index") == run(
        "tfidf @packed @tf @index --resume --decompress"
    )
    assert_records(tmp_path / "index", weights)
    assert run("all @packed @all y --decompress") == 0
    assert_records(tmp_path / "all/scores", brute_force.scores(weights, "y"))
    assert (
        run("watch @packed @live --once --decompress")
        == run("search @live @out x")
        == 0
    )
    assert_records(tmp_path / "out", brute_force.scores(weights, "x"))

    for name in ("tf", "index"):
        content = gzip.compress("\n".join(read_output_lines(tmp_path / name)).encode())
        write_folder(
            tmp_path / f"packed-{name}", {"part-0.gz": content, "_SUCCESS": ""}
        )
    assert run("tfidf-from-tf @packed-tf @out --documents 4 --decompress") == 0
    assert_records(tmp_path / "out", weights)
    assert run("search @packed-index @out y --decompress") == 0
    assert_records(tmp_path / "out", brute_force.scores(weights, "y"))
    brute_force.create_queries_df(spark, ["z"]).write.parquet(str(tmp_path / "asked"))
    assert (
        run("search-batch @packed-index @asked @out --text-col text --decompress") == 0
    )
    assert_rows(
        read_table(spark, str(tmp_path / "out")), [(0, "c.txt", weights["z", "c.txt"])]
    )


# Both inputs are intentionally corrupt.
@pytest.mark.parametrize(
    "content", [b"not gzip", gzip.compress(b"word " * 999)[:-12]], ids=len
)
def test_corrupt_gzip_file_fails_build(run, tmp_path, settings, content):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    write_folder(tmp_path / "in", {"damaged.gz": content})
    assert run("tfidf @in @tf @index --decompress") == 1
    assert not (tmp_path / "index").exists()


def test_purge_matches_rebuild_without_removed_files(spark, run, tmp_path):
    texts = {"A": "x x y", "a": "x z", "b": "x y y y", "c": "w", "d": "x"}
    write_folder(tmp_path / "texts", texts)
    for name, file_names in {
        "gone": ["A", "A", "c", None, "other"],
        "none": ["B"],
    }.items():
        brute_force.table(spark, "file_name", zip(file_names)).write.parquet(
            str(tmp_path / name)
        )
    assert run("tfidf @texts @tf @index") == run("purge @index @none @out") == 0
    assert read_output_lines(tmp_path / "out") == read_output_lines(tmp_path / "index")
    assert run("purge @index @gone @out") == run("purge @out @gone @again") == 0
    assert_records(
        tmp_path / "out", brute_force.index({name: texts[name] for name in "abd"})
    )
    assert read_output_lines(tmp_path / "again") == read_output_lines(tmp_path / "out")
    assert run("purge @index @gone @index") == 1


def test_purge_keeps_last_duplicate_record(spark, run, tmp_path):
    # The test data intentionally includes duplicate and malformed records.
    parts = {
        "Z": "x#####a\t1\ny#####a\t7",
        "b": "x#####a\t9\nx#####a\t-2\nx#####a\tNaN\n",
    }
    write_folder(tmp_path / "index", {**parts, "c": "x#####gone\t1\nz#####gone\t1"})
    brute_force.table(spark, "name", [("gone",)]).write.parquet(str(tmp_path / "gone"))
    assert run("purge @index @gone @out --id-col name") == 1
    assert run("purge @index @gone @out --id-col name --allow-unmarked") == 0
    assert_records(tmp_path / "out", {("x", "a"): -2, ("y", "a"): 7 * math.log(2, 3)})


def test_tfidf_from_tf_counts_duplicate_records(run, tmp_path):
    write_folder(
        tmp_path / "tf",
        {"p0": "x#####A\t1\nx#####a\t1\ny#####A\t2", "p1": "x#####a\t1"},
    )
    assert run("tfidf-from-tf @tf @index") == 0
    expected = ["x#####a\t0.0"] * 3 + [f"y#####a\t{2 * math.log10(3)}"]
    assert read_output_lines(tmp_path / "index") == expected


@pytest.mark.parametrize(
    "command",
    [
        "tfidf @in @tf @index --documents 0",
        "tfidf-from-tf @in @index --documents -1",
        "tfidf @missing @tf @index",
        "tfidf @in @index @index",
        "all @missing @index query",
        "word-count @in @in",
        "word-count @in/*.none @out",
        "word-count @*/*.txt @out",
        "word-count @in @",
        "search @in @index query",
    ],
)
def test_rejected_or_failed_job_has_no_side_effects(run, tmp_path, command):
    assert run(command) == 1
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    assert len(list((tmp_path / "in").iterdir())) == len(TEXTS)


def test_resume_overwrites_stale_index(run, tmp_path):
    assert run("tfidf @in @tf @index") == 0
    write_folder(tmp_path / "other", {"z": "zebra"})
    assert run("tfidf @other @tf @index --resume") == 0
    assert_records(tmp_path / "index", brute_force.index({"z": "zebra"}))


def test_resume_does_not_reuse_natural_log_frequencies(run, tmp_path):
    assert run("term-frequency @in @tf") == 0
    assert run("tfidf @in @tf @index --resume") == 0
    assert_records(tmp_path / "index", brute_force.index(TEXTS))
