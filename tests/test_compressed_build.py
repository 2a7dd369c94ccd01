"""Test that a compressed build stores and reads the same records as an uncompressed build."""

import gzip

import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.brute_force import read_output_lines, write_folder
from tests.comparison import assert_rows
from wordloom import cli
from wordloom.jobs.stored_index import open_deduplicated_index, open_index
from wordloom.sources import raw_files, records

TEXTS = brute_force.generate_topic_texts(12) | {"null": "", "Tab\t#####": "c0 café"}
INDEX = [(*key, weight) for key, weight in brute_force.index(TEXTS).items()]
# Synthetic test data: a truncated gzip part file.
TRUNCATED_GZIP = gzip.compress(b"torn#####record\t0.5\n")[:-12]


@pytest.fixture
def folders(tmp_path):
    return (
        write_folder(tmp_path / "in", TEXTS),
        str(tmp_path / "tf"),
        str(tmp_path / "index"),
    )


def parts(folder):
    return sorted(folder.glob("part-*"))


@pytest.mark.parametrize("tasks_can_read", [True, False])
def test_compressed_output_matches_uncompressed_output(
    spark, tmp_path, folders, monkeypatch, tasks_can_read
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(raw_files, "can_read", lambda path: tasks_can_read)
    monkeypatch.setattr(raw_files, "_CHUNK_BYTES", 50)
    assert cli.main(["tfidf", *folders]) == 0
    uncompressed = {
        stage: read_output_lines(tmp_path / stage) for stage in ("tf", "index")
    }
    assert cli.main(["tfidf", *folders, "--compress"]) == 0
    for stage, lines in uncompressed.items():
        compressed = b"".join(part.read_bytes() for part in parts(tmp_path / stage))
        assert gzip.decompress(compressed).decode().splitlines() == lines
    assert_rows(open_index(spark, folders[2]), INDEX)
    assert_rows(open_deduplicated_index(spark, f"{folders[2]}/part-*"), INDEX)
    assert_rows(records.read_tf_and_index(spark, *folders[1:]).drop("tf"), INDEX)


def test_truncated_gzip_raises_on_read(spark, tmp_path):
    folder = write_folder(tmp_path / "tf", {"part-00000.txt.gz": TRUNCATED_GZIP})
    with pytest.raises(PythonException, match="EOFError"):
        records.read_term_table_in_order(spark, folder, "tf").collect()


def test_reads_uncompressed_file_with_gz_extension(spark, tmp_path):
    folder = write_folder(tmp_path / "tf", {"part-00000.txt.gz": "a#####x\t1"})
    assert_rows(records.read_tf_table(spark, folder), [("a", "x", 1.0)])
    assert_rows(
        records.read_term_table_in_order(spark, folder, "tf"), [("a", "x", 1.0)]
    )
