"""Command-line interface with one subcommand per job. Each job overwrites its previous output."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem
from wordloom.jobs import inventory, table_index, text_index
from wordloom.plans.catalog import discover_queries
from wordloom.plans.feeds import FEEDS
from wordloom.session import build_session
from wordloom.sources.outputs import IncompleteOutputError
from wordloom.sources.tables import write_table
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming.indexing import FolderIndex

_log = logging.getLogger("wordloom")
# Spark task failures (e.g. on a corrupt file) surface as Py4JJavaError.
_HANDLED_ERRORS = (
    FileNotFoundError,
    IncompleteOutputError,
    ValueError,
    PySparkException,
    Py4JJavaError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 if the job fails and 2 for bad usage."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if options.get("query", "") is None:
        options["query"] = sys.stdin.readline()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        job(build_session(), **options)
    except _HANDLED_ERRORS as error:
        _log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable[..., object],
        *path_args: str,
        choices: Iterable[str] = (),
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        if choices:
            command.add_argument(
                "name", choices=sorted(choices), metavar="name", help="%(choices)s"
            )
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    inventory_cmd = add_command(
        "inventory", inventory.run_inventory, "input_path", "output_folder"
    )
    count_cmd = add_command(
        "word-count", text_index.run_word_count, "input_path", "output_folder"
    )
    tf_cmd = add_command(
        "term-frequency", text_index.run_term_frequency, "input_path", "output_folder"
    )
    tfidf_cmd = add_command(
        "tfidf", text_index.run_tfidf, "input_path", "tf_folder", "index_folder"
    )
    from_tf_cmd = add_command(
        "tfidf-from-tf", text_index.run_tfidf_from_tf, "tf_folder", "index_folder"
    )
    search_cmd = add_command(
        "search", text_index.run_search, "index_folder", "output_folder"
    )
    all_cmd = add_command("all", text_index.run_all, "input_path", "output_folder")
    table_cmd = add_command("index-table", _index_table, "table", "index_folder")
    batch_cmd = add_command(
        "search-batch", _search_batch, "index_folder", "table", "output_folder"
    )
    purge_cmd = add_command("purge", _purge, "index_folder", "table", "output_folder")
    watch_cmd = add_command("watch", _watch, "input_folder", "store_folder")
    follow_cmd = add_command(
        "follow", _run_streaming_job, "data_dir", "inbox", "store_folder", choices=FEEDS
    )
    add_command(
        "query", _run_query, "data_dir", "output_folder", choices=discover_queries()
    )

    for command in (tfidf_cmd, from_tf_cmd, all_cmd, table_cmd):
        command.add_argument(
            "--documents",
            dest="n_docs",
            type=int,
            metavar="N",
            help="use N instead of counting",
        )
    for command in (from_tf_cmd, search_cmd):
        command.add_argument(
            "--keep-case",
            dest="fold_doc_id",
            action="store_false",
            help="do not lower-case the file names in the records",
        )
    for command in (search_cmd, all_cmd):
        command.add_argument(
            "query", nargs="?", help="default: one line of standard input"
        )
    for command, id_col, text_col in (
        (table_cmd, "doc_id", "text"),
        (batch_cmd, "query_id", "query_text"),
    ):
        command.add_argument("--id-col", default=id_col, help="default: %(default)s")
        command.add_argument(
            "--text-col", default=text_col, help="default: %(default)s"
        )
    tfidf_cmd.add_argument(
        "--resume", action="store_true", help="keep the stages that are complete"
    )
    tfidf_cmd.add_argument(
        "--compress", action="store_true", help="store both stages as gzip files"
    )
    purge_cmd.add_argument("--id-col", default="file_name", help="default: %(default)s")
    for command in (search_cmd, purge_cmd):
        command.add_argument(
            "--allow-unmarked",
            action="store_true",
            help="accept an index without a success marker",
        )
    corpus_commands = (inventory_cmd, count_cmd, tf_cmd, tfidf_cmd, all_cmd)
    for command in corpus_commands:
        command.add_argument(
            "--name-depth",
            type=int,
            default=1,
            metavar="K",
            help="call a file by the last K names of its path; default: its base name",
        )
    for command in (
        *corpus_commands,
        from_tf_cmd,
        search_cmd,
        batch_cmd,
        purge_cmd,
        watch_cmd,
    ):
        command.add_argument(
            "--decompress",
            action=argparse.BooleanOptionalAction,
            help="unpack input files as their names say: .gz, .bz2 and so on",
        )
    for command in (watch_cmd, follow_cmd):
        command.add_argument(
            "--once", action="store_true", help="take in what has landed and stop"
        )
    return parser


def _index_table(
    spark: SparkSession, table: str, index_folder: str, **options: Any
) -> None:
    """Build a TF-IDF index from a Parquet table and write it as a typed table."""
    filesystem.require_disjoint_paths(spark, table, index_folder)
    table_index.index_table(_read_parquet(spark, table), index_folder, **options)


def _search_batch(
    spark: SparkSession,
    table: str,
    output_folder: str,
    id_col: str,
    text_col: str,
    **options: Any,
) -> None:
    """Run the queries in a Parquet table against a stored index and write all matches."""
    filesystem.require_disjoint_paths(spark, table, output_folder)
    queries_df = (
        _read_parquet(spark, table).select(id_col, text_col).toDF("query_id", "text")
    )
    table_index.run_search_batch(
        spark, queries=queries_df, output_folder=output_folder, **options
    )


def _purge(
    spark: SparkSession, table: str, output_folder: str, id_col: str, **options: Any
) -> None:
    """Write a reweighted copy of an index, excluding the files listed in a Parquet table."""
    filesystem.require_disjoint_paths(spark, table, output_folder)
    removed_df = _read_parquet(spark, table).select(id_col).toDF("doc_id")
    text_index.run_purge(
        spark, removed=removed_df, output_folder=output_folder, **options
    )


def _watch(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    once: bool,
    decompress: bool | None,
) -> None:
    """Incrementally index files as they arrive in a folder, resuming from the previous run."""
    job = FolderIndex(spark, store_folder, input_folder, decompress)
    if once:
        job.catch_up(job.source())
    else:
        job.start(job.source()).awaitTermination()


def _run_streaming_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    inbox: str,
    store_folder: str,
    once: bool,
) -> None:
    """Run a streaming job on Parquet files arriving in `inbox`; `--once` also writes `result`."""
    filesystem.require_disjoint_paths(spark, inbox, store_folder)
    feed = FEEDS[name](Warehouse(spark, data_dir), store_folder)
    if once:
        feed.job.catch_up(feed.source(inbox))
        write_table(feed.job.result(), filesystem.join(store_folder, "result"))
    else:
        feed.job.start(feed.source(inbox)).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str
) -> None:
    """Run a catalog query, writing its rows to `result` and any index or model to `stored`."""
    filesystem.require_disjoint_paths(spark, data_dir, output_folder)
    query = discover_queries()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    options = (
        {"output": filesystem.join(output_folder, "stored")} if accepts_output else {}
    )
    write_table(
        query(spark, data_dir, **options), filesystem.join(output_folder, "result")
    )


def _read_parquet(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(filesystem.escape_glob(table))
