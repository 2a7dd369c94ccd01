"""Test each CLI command end to end on Parquet files. All texts and chat turns are synthetic."""

from __future__ import annotations

import pytest

from wordloom.llm import cli
from wordloom.llm.queries import PIECE_FILE, RANK_FILE, TOKENIZER_FILE, tokenizer_path
from wordloom.llm.sharding import ShardedDataset

SENTENCE = "The quiet river runs past seven mills and under one old bridge."
DOCUMENTS = (
    "doc_id long, text string, lang string",
    [
        (1, f"Home | News\n{SENTENCE}", "en"),
        (2, SENTENCE, "en"),
        (3, "Released under the MIT License.", None),
        (4, None, None),
    ],
)
GREETING = ("doc_id long, text string", [(1, "Hello world")])
VECTORS = (
    "vec_id long, embedding array<float>, label int",
    [(1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [0.0, 1.0], 0)],
)
EVENTS = (
    "conv_id long, turn int, message_id int, seq int, kind string, role string, text string",
    [(1, 0, 0, 0, "message", "user", "Hel"), (1, 0, 0, 1, "delta", None, "lo")],
)


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, table, *options):
        source_path = str(tmp_path / "source")
        output_path = str(tmp_path / "output")
        spark.createDataFrame(table[1], table[0]).coalesce(1).write.parquet(source_path)
        assert cli.main([command, source_path, output_path, *options]) == 0
        return sorted(spark.read.parquet(output_path).collect(), key=lambda row: row[0])

    return run_command


@pytest.mark.parametrize(
    "command, table, column, expected",
    [
        ("clean --max-lost-percent 5", DOCUMENTS, "doc_id", [2]),
        ("tag-languages", DOCUMENTS, "lang_pred", ["en", "en", "en", "und"]),
        ("tag-licenses", DOCUMENTS, "licenses", [[], [], ["MIT"], []]),
        ("dedup-texts --threshold 0.7", DOCUMENTS, "doc_id", [1, 3, 4]),
        ("group-vectors", VECTORS, "kept", [True, False, True]),
        ("render-chats", EVENTS, "formatted", ["<s>user<|text|>Hello</s>"]),
    ],
)
def test_command_writes_expected_output(run, command, table, column, expected):
    name, *options = command.split()
    assert [row[column] for row in run(name, table, *options)] == expected


def test_dedup_lines(run):
    rows = run("dedup-lines", DOCUMENTS, "--min-docs", "2")
    assert [row.text for row in rows[:2]] == ["Home | News", SENTENCE]


def test_decontaminate_and_search(spark, run, tmp_path):
    benchmark_path = str(tmp_path / "benchmark")
    spark.sql("SELECT 'q1' AS item_id, 'Seven mills' AS text").write.parquet(
        benchmark_path
    )
    assert [row.doc_id for row in run("decontaminate", DOCUMENTS, benchmark_path)] == [
        3,
        4,
    ]
    source_path = str(tmp_path / "source")
    results_path = str(tmp_path / "best")
    assert (
        cli.main(["search", source_path, results_path, benchmark_path, "--top", "1"])
        == 0
    )
    assert [row[:3] for row in spark.read.parquet(results_path).collect()] == [
        ("q1", 1, 2)
    ]


def test_redact_and_audit_items(spark, run, tmp_path):
    benchmark_path, source_path, audit_path = (
        str(tmp_path / name) for name in ("benchmark", "source", "audit")
    )
    spark.sql("SELECT 'q1' AS item_id, 'Seven mills' AS text").write.parquet(
        benchmark_path
    )
    rows = run("redact", DOCUMENTS, benchmark_path, "--marker", "<gone>")
    assert len(rows) == 4 and rows[1].text == SENTENCE.replace("seven mills", "<gone>")
    assert cli.main(["audit-items", source_path, audit_path, benchmark_path]) == 0
    assert list(map(tuple, spark.read.parquet(audit_path).collect())) == [("q1", 2, 1)]


def test_align(spark, tmp_path):
    source_path = str(tmp_path / "source")
    output_path = str(tmp_path / "output")
    spark.createDataFrame(GREETING[1], GREETING[0]).write.parquet(source_path)
    tokenizer_paths = map(tokenizer_path, (TOKENIZER_FILE, PIECE_FILE))
    assert cli.main(["align", source_path, output_path, *tokenizer_paths]) == 0
    assert spark.read.parquet(f"{output_path}/alignments").first().n_groups == 2
    assert {
        row.a_id for row in spark.read.parquet(f"{output_path}/links").collect()
    } == {18435, 995}


def test_encode(run):
    assert run("encode", GREETING, tokenizer_path(RANK_FILE)) == [(1, [15496, 995])]


def test_pack(run):
    (sequence,) = run(
        "pack", GREETING, tokenizer_path(TOKENIZER_FILE), "--max-tokens", "8"
    )
    assert (sequence.n_tokens, len(sequence.ids)) == (3, 4 * 8)


def test_reshard_and_invalid_path_errors(spark, tmp_path):
    data_path, adopted_path, resharded_path = (
        str(tmp_path / name) for name in ("data", "old", "new")
    )
    spark.range(10, 30).selectExpr("id AS doc_id", "string(id) AS text").write.parquet(
        data_path
    )
    assert cli.main(["reshard", data_path, resharded_path]) == 1
    assert cli.main(["adopt-shards", data_path, adopted_path]) == 0
    assert cli.main(["reshard", adopted_path, resharded_path, "--shards", "2"]) == 0
    assert (
        cli.main(["clean", data_path, resharded_path])
        == cli.main(["clean", data_path, f"{data_path}/inside"])
        == 1
    )
    assert ShardedDataset(spark, resharded_path).sizes() == {0: 30, 1: 30}
