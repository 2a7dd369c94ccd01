"""Sample data and helpers for the tests. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "node",
    "item",
    "root",
    "group",
    "hash",
    "place",
    "line",
    "dropped",
    "batch",
    "size",
    "index",
    "file",
    "count",
    "part",
    "block",
    "event",
    "words",
    "ids",
    "start",
    "kept",
    "n_words",
    "n_lines",
    "clean_text",
    "score",
    "accepted",
    "notices",
    "component_id",
    "odd.name",
    "window",
    "shingle",
    "spans",
    "n_hit",
    "term",
    "terms",
    "rank",
    "pair",
    "number",
    "others",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "12 345 !!!",
    "Ünïcödé İ ΣΑΣ straße 日本語のテキスト 🙂🙂 é",
    "no break line\u0085next\x1cfile　wide",
    "nul\x00byte and back\\slash",
    "it's  they're\n\n\n  we'll   'd 'S x'y \n",
    "<|endoftext|> plain",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def items(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(item_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def alphanumeric_words(text: str | None) -> list[str]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def prose(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate one line of random words ending in a period."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words)) + "."


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(tuple(row) for row in df.collect())


def reference_component_labels(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
