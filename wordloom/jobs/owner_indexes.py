"""Per-owner TF-IDF indexes, each in a partition that can be read or overwritten independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.operators.weights import build_index_per_collection
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize, scratch_scope
from wordloom.sources.outputs import create_output_writer, require_complete
from wordloom.sources.tables import write_by_term

_SCHEMA = (
    "owner_name string, term string, doc_id string, tfidf double, collection string"
)


class OwnerIndexes:
    """Per-owner indexes under one root folder. Documents are ``(doc_id, owner_name)`` strings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def build_all(self, documents: DataFrame, corpus: DataFrame) -> None:
        """Overwrite all indexes in one run. Documents with no owner form their own collection."""
        with scratch_scope(self.spark):
            # Range-partition instead of using one task per owner, to spread out large owners.
            sorted_index = _build_owner_indexes(documents, corpus).orderBy(
                "collection", "term", "doc_id"
            )
            writer = create_output_writer(
                sorted_index, self.folder, "overwrite"
            ).partitionBy("collection")
            writer.option("partitionOverwriteMode", "static").parquet(self.folder)

    def rebuild(
        self, owner: str | None, documents: DataFrame, corpus: DataFrame
    ) -> None:
        """Overwrite one owner's index, tokenizing only that owner's text."""
        owner_docs = documents.where(F.col("owner_name").eqNullSafe(owner))
        folder = filesystem.join(
            self.folder, f"collection={self._collection_of(owner)}"
        )
        with scratch_scope(self.spark):
            owner_corpus = skew_join(
                corpus, owner_docs, "doc_id", "left_semi", spread_by="line_offset"
            )
            write_by_term(
                _build_owner_indexes(owner_docs, owner_corpus).drop("collection"),
                folder,
            )

    def read_all(self) -> DataFrame:
        """Read ``(owner_name, term, doc_id, tfidf)`` for all owners."""
        return self._scan().drop("collection")

    def read(self, owner: str | None) -> DataFrame:
        """Read one owner's index. Partition pruning skips all other owners' files."""
        partition_filter = F.col("collection") == self._collection_of(owner)
        return self._scan().where(partition_filter).drop("collection")

    def _scan(self) -> DataFrame:
        require_complete(self.spark, self.folder)
        return self.spark.read.schema(_SCHEMA).parquet(
            filesystem.escape_glob(self.folder)
        )

    def _collection_of(self, owner: str | None) -> str:
        partition_name = _owner_partition_name(F.lit(owner).cast("string"))
        return self.spark.sql("VALUES (0)").select(partition_name).first()[0]


def _owner_partition_name(owner: Column) -> Column:
    """Return a filesystem-safe partition value for an owner.

    The raw name is unsafe: Spark writes null and "" to the same partition, and some file systems
    ignore case or limit name length. The value is a readable prefix plus a hash of the exact name.
    """
    prefix = F.regexp_extract(F.lower(owner), "[a-z0-9_]{1,24}", 0)
    return F.coalesce(F.concat(prefix, F.lit("-"), F.md5(owner)), F.lit("unowned"))


def _build_owner_indexes(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    doc_collections = documents.withColumn(
        "collection", _owner_partition_name(F.col("owner_name"))
    )
    owners = materialize(doc_collections.select("collection", "owner_name").distinct())
    index = build_index_per_collection(corpus, doc_collections)
    index_with_owners = skew_join(
        index, owners, "collection", spread_by=["term", "doc_id"]
    )
    return index_with_owners.select(
        "owner_name", "term", "doc_id", "tfidf", "collection"
    )
