"""Sharded document datasets, with resharding that minimizes data movement.

A sharded dataset is a folder with a manifest that maps Parquet files to shards. Data files are
immutable. Resharding writes a new manifest that reuses unaffected files and lists replacements for
those that lose rows, so the old dataset stays readable and a failed run loses no data. A shard
spans many files, and no step processes more than one file's rows in a single group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom import filesystem
from wordloom.llm.columns import text_or_empty
from wordloom.llm.tables import read_parquet
from wordloom.llm.transfers import Transfer, plan_transfers
from wordloom.scaling.joins import skew_join, get_shuffle_partitions
from wordloom.scaling.scratch import materialize, scratch_scope, measure_table_size
from wordloom.sources.outputs import IncompleteOutputError

FILE_BYTES = 128 << 20

_LAYOUT_FILE = "_SHARDS"
_MANIFEST_SCHEMA = "file string, shard int, rows bigint, bytes bigint"
# Groups above this fraction of the mean shard size are assigned first; min-cost flow does the rest.
_HEAVY_HITTER_FRACTION = 0.02


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


class ShardedDataset:
    """A sharded document dataset stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = filesystem.read_marker(spark, filesystem.join(folder, _LAYOUT_FILE))
        if layout is None:
            raise IncompleteOutputError(
                f"{folder} is missing or incomplete: no {_LAYOUT_FILE} file"
            )
        self.spark = spark
        self.schema = StructType.fromJson(layout["schema"])
        manifest_path = filesystem.escape_glob(filesystem.join(folder, "manifest"))
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)

    @classmethod
    def create(
        cls,
        docs: DataFrame,
        shard_col: Column,
        folder: str,
        file_bytes: int = FILE_BYTES,
    ) -> ShardedDataset:
        """Write each row to the shard given by ``shard_col``, or to shard 0 if it is null.

        ``folder`` must be new. Input columns named ``shard`` or ``slot`` are dropped. The average
        uncompressed file size is at most ``file_bytes``, regardless of shard size.
        """
        df = docs.withColumn("shard", F.coalesce(shard_col.cast("int"), F.lit(0))).drop(
            "slot"
        )
        n_files = math.ceil(measure_table_size(df).bytes / file_bytes)
        n_files = max(n_files, get_shuffle_partitions(docs.sparkSession))
        partitioned = df.repartitionByRange(n_files, "shard", _text_hash(), "doc_id")
        return cls._commit(
            _write_files(partitioned, folder), df.drop("shard").schema, folder
        )

    @classmethod
    def adopt(cls, spark: SparkSession, data_path: str, folder: str) -> ShardedDataset:
        """Register the Parquet files in ``data_path/shard=N`` as a dataset in the new ``folder``.

        No data is copied. Files without a shard number go to shard 0. A ``slot`` column is ignored.
        """
        df = read_parquet(spark, data_path)
        with scratch_scope(spark):
            manifest = materialize(_build_manifest(spark, data_path))
            if not manifest.groupBy("file").count().where("count > 1").isEmpty():
                raise ValueError(f"a file in {data_path} holds rows of several shards")
            return cls._commit(manifest, df.drop("shard", "slot").schema, folder)

    def read(self) -> DataFrame:
        """Return all rows with ``shard`` and ``slot``, a contiguous 0-based index per shard."""
        file_offsets = materialize(
            self.manifest.withColumn("first_slot", _sum_preceding_files("rows"))
        )
        df = skew_join(
            self._scan(self.manifest), file_offsets, "file", spread_by="index"
        )
        return df.select(
            "row.*", "shard", (F.col("first_slot") + F.col("index")).alias("slot")
        )

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.manifest.groupBy("shard").agg(F.sum("bytes")).collect())

    def reshard(
        self,
        shards: int | Mapping[int, int],
        folder: str,
        zones: Mapping[int, str] | None = None,
    ) -> ShardedDataset:
        """Reshard into the new ``folder``, given a number of equal shards or per-shard capacities.

        Identical texts within a shard form a group, even across files, and stay co-located unless
        the group exceeds every new shard's capacity. The few heavy hitters are assigned first. For
        the rest, ``plan_transfers`` computes the bytes to move, and each old shard is split
        accordingly at group boundaries. The new dataset still references this one's unaffected files.

        All rows are preserved, including duplicates, rows with nulls and rows larger than a shard.
        Null text is treated as empty. Shards may end up empty, and empty input gives empty output.
        """
        shard_sizes = self.sizes()
        if isinstance(shards, int):
            if shards < 1:
                raise ValueError(f"there must be at least one shard, got {shards}")
            shards = dict.fromkeys(
                range(shards), math.ceil(sum(shard_sizes.values()) / shards)
            )
        if sum(shards.values()) < sum(shard_sizes.values()):
            raise ValueError(
                f"the new shards cannot hold {sum(shard_sizes.values())} bytes"
            )
        with scratch_scope(self.spark):
            df = skew_join(
                self._scan(self.manifest), self.manifest, "file", spread_by="index"
            )
            df = materialize(df.select("file", "index", "shard", "hash", "size"))
            routes = materialize(_route_rows(df, shard_sizes, shards, zones))
            file_routes = routes.groupBy("file").agg(
                F.when(F.min("to") == F.max("to"), F.min("to")).alias("to"),
                F.bool_or(F.col("to") != F.col("shard")).alias("loses_rows"),
            )
            affected_files = materialize(file_routes.where("loses_rows"))
            new_files = _write_files(self._routed(affected_files, routes), folder)
            unchanged_files = self.manifest.join(affected_files, "file", "left_anti")
            return self._commit(
                unchanged_files.unionByName(new_files), self.schema, folder
            )

    def _routed(self, affected_files: DataFrame, routes: DataFrame) -> DataFrame:
        """Return affected files' rows with their new ``shard``. Only split files are shuffled."""
        whole_files = affected_files.dropna(subset="to")
        split_files = affected_files.where("to IS NULL").select("file")
        whole_file_rows = skew_join(
            self._scan(whole_files), whole_files, "file", spread_by="index"
        )
        row_routes = materialize(
            skew_join(routes, split_files, "file", spread_by="index")
        )
        split_file_rows = skew_join(
            self._scan(split_files), row_routes, ["file", "index"], spread_by=()
        )
        return whole_file_rows.select("row.*", F.col("to").alias("shard")).union(
            split_file_rows.select("row.*", "to")
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        """Read the listed files as ``(row, size, hash, file, index)``."""
        paths = [
            filesystem.escape_glob(unquote(uri))
            for (uri,) in files.select("file").collect()
        ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            F.struct("*").alias("row"),
            document_size().alias("size"),
            _text_hash().alias("hash"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
        )

    @classmethod
    def _commit(
        cls, manifest: DataFrame, schema: StructType, folder: str
    ) -> ShardedDataset:
        spark = manifest.sparkSession
        manifest.write.parquet(filesystem.join(folder, "manifest"))
        layout = {"schema": schema.jsonValue()}
        filesystem.write_marker(spark, filesystem.join(folder, _LAYOUT_FILE), layout)
        return cls(spark, folder)


def _route_rows(
    df: DataFrame,
    shard_sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None,
) -> DataFrame:
    """Map each ``(file, index, shard, hash, size)`` row to a route ``(file, index, shard, to)``."""
    # There are at most 50 heavy hitters per new shard, regardless of dataset size.
    threshold = (
        _HEAVY_HITTER_FRACTION * sum(shard_sizes.values()) / max(1, len(capacities))
    )
    group_sizes = df.groupBy("shard", "hash").agg(F.sum("size").alias("bytes"))
    heavy_hitters = (
        group_sizes.where(F.col("bytes") > threshold)
        .orderBy(F.desc("bytes"), "shard", "hash")
        .collect()
    )
    pending_bytes = Counter(shard_sizes)
    free_bytes = Counter(capacities)
    assignments = []
    for shard, text_hash, n_bytes in heavy_hitters:
        target = shard if free_bytes[shard] >= n_bytes else None
        if target is None and n_bytes <= max(capacities.values()):
            target = max(
                capacities,
                key=lambda s: (
                    min(free_bytes[s], n_bytes),
                    free_bytes[s] - pending_bytes[s],
                    -s,
                ),
            )
        if target is not None:
            pending_bytes[shard], free_bytes[target] = pending_bytes[
                shard
            ] - n_bytes, max(0, free_bytes[target] - n_bytes)
        assignments.append(
            {
                "shard": shard,
                "hash": text_hash,
                "to": target,
                "is_split": target is None,
            }
        )

    schema = pa.schema(
        {"shard": "int32", "hash": "int64", "to": "int32", "is_split": "bool"}
    )
    assignments_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments, schema)
    )
    joined = skew_join(
        df, assignments_df, ["shard", "hash"], "left", spread_by=["file", "index"]
    )
    block_key = F.when(F.col("is_split"), F.xxhash64("file", "index")).otherwise(
        F.col("hash")
    )
    unassigned = joined.where("to IS NULL").drop("to").withColumn("block", block_key)
    by_block = unassigned.groupBy("shard", "block")
    blocks = by_block.agg(F.min("file").alias("file"), F.sum("size").alias("bytes"))
    block_targets = materialize(
        _assign_blocks_to_shards(
            materialize(blocks), plan_transfers(pending_bytes, free_bytes, zones)
        )
    )
    routed = skew_join(
        unassigned, block_targets, ["shard", "block"], spread_by=["file", "index"]
    )
    columns = ["file", "index", "shard", "to"]
    return routed.select(*columns).union(joined.dropna(subset="to").select(*columns))


def _assign_blocks_to_shards(blocks: DataFrame, plan: list[Transfer]) -> DataFrame:
    """Return ``(shard, block, to)``, ordering blocks by first file and assigning by byte midpoint."""
    byte_ranges = []
    for _, transfers in groupby(plan, lambda transfer: transfer.source):
        end = 0
        for source, target, n_bytes in sorted(
            transfers, key=lambda t: t.source != t.target
        ):
            begin, end = end, end + n_bytes
            byte_ranges.append(
                {"shard": source, "to": target, "begin": begin, "end": end}
            )
    schema = pa.schema(
        {"shard": "int32", "to": "int32", "begin": "int64", "end": "int64"}
    )
    ranges_df = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist(byte_ranges, schema)
    )
    files = blocks.groupBy("shard", "file").agg(F.sum("bytes").alias("bytes"))
    files = files.withColumn("start", _sum_preceding_files("bytes"))
    overlaps = files.join(ranges_df, "shard").where(
        "begin < start + bytes AND end > start"
    )
    relative_range = F.struct((F.col("end") - F.col("start")).alias("end"), "to")
    file_ranges = overlaps.groupBy("file").agg(
        F.sort_array(F.collect_list(relative_range)).alias("stretches")
    )

    midpoint = (
        F.sum("bytes").over(Window.partitionBy("file").orderBy("block"))
        - F.col("bytes") / 2
    )
    candidate_ranges = F.filter(
        "stretches", lambda byte_range: byte_range["end"] > F.col("middle")
    )
    blocks_with_ranges = blocks.withColumn("middle", midpoint).join(file_ranges, "file")
    return blocks_with_ranges.select(
        "shard", "block", candidate_ranges[0]["to"].alias("to")
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _sum_preceding_files(col_name: str) -> Column:
    """Sum a manifest column over the preceding files in the same shard."""
    window = (
        Window.partitionBy("shard")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(col_name).over(window), F.lit(0))


def _write_files(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` partitioned by ``shard`` and return manifest entries for the new files."""
    data_path = filesystem.join(folder, "data")
    df.write.partitionBy("shard").option("compression", "zstd").parquet(data_path)
    return _build_manifest(df.sparkSession, data_path)


def _build_manifest(spark: SparkSession, data_path: str) -> DataFrame:
    df = spark.read.schema("text string, shard int").parquet(
        filesystem.escape_glob(data_path)
    )
    shard_col = F.zeroifnull("shard").alias("shard")
    return df.groupBy(F.col("_metadata.file_path").alias("file"), shard_col).agg(
        F.count("*").alias("rows"), F.sum(document_size()).alias("bytes")
    )
