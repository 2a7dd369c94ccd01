"""Term positions, the positional index, and phrase and proximity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.lists import concat_ordered
from wordloom.operators.search import match_terms
from wordloom.operators.tokens import zip_with_next
from wordloom.scaling.joins import skew_join, num_partitions_for
from wordloom.scaling.ordering import (
    MAX,
    MIN,
    SUM,
    aggregate_preceding,
    get_value_range,
)
from wordloom.scaling.scratch import materialize

# Sentinel position used when a term has no next occurrence.
_MAX_POSITION = 2**62


def compute_term_positions(corpus: DataFrame) -> DataFrame:
    """Return ``(doc_id, position, term, following)`` for every term occurrence.

    Positions are 1-based and continue across a document's rows in ``line_offset`` order. Tokens
    that are not terms are not counted. ``following`` is the next term in the same row, if any.
    """
    lines = corpus.select("doc_id", "line_offset", text.terms("text").alias("terms"))
    lines = lines.withColumn("n_terms", F.array_size("terms"))
    bounds = get_value_range(corpus, "line_offset")
    line_starts = aggregate_preceding(
        lines, "doc_id", "line_offset", "n_terms", SUM, "before", bounds
    )
    occurrences = line_starts.select(
        "doc_id",
        "before",
        F.posexplode(zip_with_next(F.col("terms"))).alias("place", "pair"),
    )
    position = F.coalesce("before", F.lit(0)) + F.col("place") + 1
    return occurrences.select("doc_id", position.alias("position"), "pair.*")


def find_positions_for_terms(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the rows of ``compute_term_positions`` whose ``term`` is in ``terms``.

    The text is tokenised once. Only each row's term count and the positions of the requested
    terms are retained, so shuffle size does not grow with the rest of the text.
    """
    # The generator blocks predicate pushdown, which would tokenise each row a second time.
    lines = corpus.select("*", F.explode(F.array(text.terms("text"))).alias("terms"))
    occurrences = lines.select(
        "doc_id",
        "line_offset",
        F.array_size("terms").alias("n_terms"),
        F.posexplode(zip_with_next(F.col("terms"))).alias("place", "pair"),
    ).select("doc_id", "line_offset", "n_terms", "place", "pair.*")
    target_terms = materialize(
        terms.select("term", F.lit(True).alias("is_wanted")).distinct()
    )
    flagged = skew_join(
        occurrences, target_terms, "term", "left", spread_by=["doc_id", "line_offset"]
    )
    filtered = materialize(flagged.where("is_wanted OR place = 0"))

    line_lengths = filtered.where("place = 0").select(
        "doc_id", "line_offset", "n_terms"
    )
    bounds = get_value_range(line_lengths, "line_offset")
    line_starts = aggregate_preceding(
        line_lengths, "doc_id", "line_offset", "n_terms", SUM, "before", bounds
    )
    position = F.coalesce("before", F.lit(0)) + F.col("place") + 1
    matches = filtered.where("is_wanted").join(line_starts, ["doc_id", "line_offset"])
    return matches.select("doc_id", position.alias("position"), "term", "following")


def build_position_blocks(
    positions: DataFrame, block_size: int = 2**16, n_ranges: int | None = None
) -> DataFrame:
    """Build the positional index as ``(term, doc_id, block, positions)`` for storage and search.

    Each row lists a term's positions in ascending order within one block of ``block_size``
    document positions, so row and task sizes do not grow with the longest document.

    If ``n_ranges`` is set, the data is range-partitioned by term into that many partitions before
    aggregation, so writing it in term order needs no second shuffle.
    """
    positions = positions.withColumn(
        "block", F.expr(f"(position - 1) div {block_size}")
    )
    if n_ranges:
        positions = positions.repartitionByRange(n_ranges, "term", "doc_id", "block")
    sorted_positions = F.sort_array(F.collect_list("position"))
    return positions.groupBy("term", "doc_id", "block").agg(
        sorted_positions.alias("positions")
    )


def merge_position_blocks(blocks: DataFrame) -> DataFrame:
    """Merge position blocks into one ``(term, doc_id, n, positions)`` row per term and document.

    Only documents with more than one block are shuffled. Each merged list must fit in one row.
    """
    multi_block_docs = materialize(
        blocks.where(F.col("block") > 0).select("doc_id").distinct()
    )
    single_block, multi_block = (
        skew_join(blocks, multi_block_docs, "doc_id", how, spread_by=["term", "block"])
        for how in ("left_anti", "left_semi")
    )
    merged = multi_block.groupBy("term", "doc_id").agg(
        concat_ordered("positions", by="block")
    )
    position_lists = single_block.drop("block").unionByName(merged)
    return position_lists.select(
        "term", "doc_id", F.size("positions").cast("long").alias("n"), "positions"
    )


def explode_position_blocks(index: DataFrame) -> DataFrame:
    """Explode stored position blocks into the ``compute_term_positions`` schema for searching."""
    following = F.lit(None).cast("string").alias("following")
    return index.select(
        "doc_id", F.explode("positions").alias("position"), "term", following
    )


def phrase_search(positions: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, n_hits, first_position)`` for exact phrase matches.

    Queries with fewer than two terms are ignored. Each occurrence of a phrase term implies a
    candidate start position, and a start position matched by every term of the phrase is a hit.
    Hits may overlap and may span lines.
    """
    phrases = queries.select("query_id", text.terms("text").alias("terms"))
    phrase_terms = phrases.where(F.size("terms") > 1).select(
        "query_id",
        F.size("terms").alias("length"),
        F.posexplode(zip_with_next(F.col("terms"))).alias("slot", "pair"),
    )
    phrase_terms = phrase_terms.select(
        "query_id",
        "length",
        "slot",
        "pair.term",
        F.col("pair.following").alias("expected"),
    )
    term_matches = skew_join(
        positions,
        materialize(phrase_terms),
        "term",
        spread_by=["doc_id", "position"],
        spread_right_by=["query_id", "slot"],
    )
    # Checking the next term on the same line prunes most occurrences before any shuffle.
    candidates = term_matches.where(
        F.coalesce(F.col("following") == F.col("expected"), F.lit(True))
    )
    start = (F.col("position") - F.col("slot")).alias("start")
    # Each start position has few rows, so map-side aggregation would only waste memory in the
    # tasks that read common terms.
    n_partitions = num_partitions_for(positions.sparkSession, candidates.count())
    starts = candidates.select("query_id", "doc_id", start, "length")
    start_counts = (
        starts.repartition(n_partitions, "doc_id", "start")
        .groupBy(*starts.columns)
        .count()
    )
    return (
        start_counts.where(F.col("count") == F.col("length"))
        .groupBy("query_id", "doc_id")
        .agg(F.count("*").alias("n_hits"), F.min("start").alias("first_position"))
    )


def proximity_search(positions: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, span, first_position)`` for the shortest span with all terms.

    Queries with fewer than two distinct terms are ignored. Ties go to the earliest span.

    A span starting at an occurrence must extend to the first occurrence of every term and, for
    each occurrence before its start, to the next occurrence of that term. Its end is therefore a
    running maximum, which avoids a self-join and never collects a document into one partition.
    """
    terms_with_count = terms.withColumn(
        "n_terms", F.count("*").over(Window.partitionBy("query_id"))
    )
    terms = materialize(terms_with_count.where(F.col("n_terms") > 1))
    occurrences = positions.select("doc_id", "position", "term")
    occurrences = materialize(
        skew_join(
            occurrences, terms, "term", "left_semi", spread_by=["doc_id", "position"]
        )
    )
    bounds = get_value_range(occurrences, "position")
    starts = skew_join(
        _with_next_position(occurrences, bounds),
        materialize(_documents_with_all_terms(occurrences, terms)),
        ["doc_id", "term"],
        spread_by="position",
        spread_right_by="query_id",
        reused=True,
    )
    starts = aggregate_preceding(
        starts.drop("term"),
        ["query_id", "doc_id"],
        "position",
        "next",
        MAX,
        "owed",
        bounds,
    )
    end = F.greatest("earliest_end", "owed")
    span = F.struct(
        (end - F.col("position") + 1).alias("span"),
        F.col("position").alias("first_position"),
    )
    valid_starts = starts.where(end < _MAX_POSITION)
    shortest_spans = valid_starts.groupBy("query_id", "doc_id").agg(
        F.min(span).alias("best")
    )
    return shortest_spans.select("query_id", "doc_id", "best.*")


def _with_next_position(occurrences: DataFrame, bounds: tuple[int, int]) -> DataFrame:
    """Add ``next``: the term's next position in the document, or ``_MAX_POSITION`` if none."""
    low, high = bounds
    with_reverse_key = occurrences.withColumn("back", -F.col("position"))
    with_next = aggregate_preceding(
        with_reverse_key,
        ["doc_id", "term"],
        "back",
        "position",
        MIN,
        "next",
        (-high, -low),
    )
    return with_next.select(
        *occurrences.columns, F.coalesce("next", F.lit(_MAX_POSITION)).alias("next")
    )


def _documents_with_all_terms(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, earliest_end, term)`` for documents with every query term."""
    first_positions = occurrences.groupBy("term", "doc_id").agg(
        F.min("position").alias("first")
    )
    return (
        match_terms(first_positions, terms)
        .groupBy("query_id", "doc_id", "n_terms")
        .agg(
            F.max("first").alias("earliest_end"), F.collect_list("term").alias("found")
        )
        .where(F.size("found") == F.col("n_terms"))
        .select("query_id", "doc_id", "earliest_end", F.explode("found").alias("term"))
    )
