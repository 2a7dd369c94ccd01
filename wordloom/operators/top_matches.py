"""The best few documents for very many queries, such as a whole search log.

Scoring every match of every query costs the number of queries times the length of their posting
lists, and both grow with a deployment. Nearly all of that is spent on the long lists, so they are
handled apart. Call their terms *common* and the others *rare*. A document without a rare term
scores what the common terms give it, so it can only be among the best if it is among the best for
the common terms alone. Those leaders are found once for each set of common terms, however many
queries share it. That is the same problem again, with fewer queries and a higher bar for *common*.

In a large index even the lists of rarer terms are long, and few queries share them. Its exact
searches are ranked within shards of the documents instead, where matches never become rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.weights import RANKING_PRECISION
from wordloom.operators.postings import champion_lists
from wordloom.operators.search import (
    top_k_per_query,
    match_terms,
    lookup_postings,
    score_terms,
)
from wordloom.operators.shard_search import best_in_shards
from wordloom.operators.weights import document_frequency
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize

# Each time common terms are set apart, lists must be this many times longer to stay common.
_TIER_RATIO = 32
# Setting common terms apart costs about this many passes over the postings, plus a fixed delay in
# which a core could have scored this many. It is done only where it saves more than that.
_OVERHEAD_PASSES = 4
_OVERHEAD_PER_CORE = 1_000_000
# An index with more postings than this is searched in shards.
_MAX_JOINED_POSTINGS = 250_000


class DistinctQueries:
    """Requests reduced to their distinct sets of terms, so that each set is answered once.

    ``requests`` maps every ``request_id`` to the ``query_id`` of its set and counts its
    ``n_terms``; ``terms`` lists each set's terms.
    """

    def __init__(self, requests: DataFrame):
        sets = requests.select(
            F.col("query_id").alias("request_id"),
            text.extract_distinct_terms("text").alias("terms"),
        ).withColumn("query_id", _term_set_fingerprint(F.col("terms")))
        self.requests = sets.select(
            "request_id", "query_id", F.size("terms").cast("long").alias("n_terms")
        )
        self.terms = materialize(
            sets.select("query_id", F.explode_outer("terms").alias("term"))
            .dropna()
            .distinct()
        )

    def for_each_request(self, answers: DataFrame, how: str = "inner") -> DataFrame:
        """Hand the rows of ``answers``, keyed by ``query_id``, to every request with that set."""
        answers = materialize(answers)
        joined = skew_join(
            self.requests, answers, "query_id", how, spread_by="request_id"
        )
        return joined.drop("query_id")


def search_top_k(
    postings: DataFrame,
    terms: DataFrame,
    k: int = 10,
    min_quality: float = 1.0,
    short_list: int = 200,
) -> DataFrame:
    """``(query_id, doc_id, score, rank)`` for each query's ``k`` best documents.

    ``postings`` are the index rows of ``terms``, with weights of zero or more. Lists of at most
    ``short_list`` postings are always read in full. Scores are always true scores. With
    ``min_quality`` below 1 the choice of documents may be approximate, but each query's scores add
    up to at least that share of the best possible sum. No row depends on the size of the cluster.
    """
    if not 0 < min_quality <= 1:
        raise ValueError(
            f"min_quality must be above 0 and at most 1, got {min_quality}"
        )
    postings = postings.select("term", "doc_id", "tfidf")
    lengths = materialize(document_frequency(postings))
    search = _TieredSearch(
        postings, lengths, lengths.agg(F.sum("df")).first()[0] or 0, k
    )
    return search.best(terms, max(short_list, k), min_quality)


@dataclass(frozen=True)
class _TieredSearch:
    """Searches for the ``k`` best in ``postings``; ``lengths`` has each term's ``df`` there."""

    postings: DataFrame
    lengths: DataFrame
    n_postings: int
    k: int

    def best(
        self, terms: DataFrame, cutoff: int, min_quality: float = 1.0
    ) -> DataFrame:
        """Each query's best documents, where terms in more than ``cutoff`` documents are common."""
        if min_quality == 1 and self.n_postings > _MAX_JOINED_POSTINGS:
            needed = lookup_postings(self.postings, terms).withColumnRenamed(
                "tfidf", "weight"
            )
            return best_in_shards(
                needed, terms.withColumn("query_weight", F.lit(1.0)), self.k
            )
        known = skew_join(
            terms, self.lengths, "term", spread_by="query_id", reused=True
        )
        # Cost may choose between two exact methods, but never whether to approximate.
        if min_quality == 1 and not self._long_lists_dominate(known, cutoff):
            return top_k_per_query(score_terms(self.postings, terms), self.k)

        marked = _with_common_sets(known, cutoff)
        common = marked.where(F.col("df") > cutoff)
        mixed = marked.where((F.col("df") <= cutoff) & F.col("set_id").isNotNull())
        all_rare = marked.where(F.col("set_id").isNull())

        shared = materialize(
            common.select(F.col("set_id").alias("query_id"), "term").distinct()
        )
        if min_quality < 1:
            leaders = self._nearly_best(shared, cutoff, min_quality)
        else:
            leaders = self.best(shared, cutoff * _TIER_RATIO)
        leaders = materialize(
            leaders.selectExpr("query_id AS set_id", "doc_id", "0D AS score")
        )
        members = common.select("query_id", "set_id").distinct()
        followed = skew_join(members, leaders, "set_id", spread_by="query_id").drop(
            "set_id"
        )
        candidates = _sum_scores(score_terms(self.postings, mixed), followed)
        scores = self._add_weights(candidates, common).union(
            score_terms(self.postings, all_rare)
        )
        return top_k_per_query(scores, self.k)

    def _long_lists_dominate(self, known: DataFrame, cutoff: int) -> bool:
        """Whether scoring every query in full would read the long lists many times over."""
        reads = known.where(F.col("df") > cutoff).selectExpr("sum(double(df)) AS n")
        delay = _OVERHEAD_PER_CORE * known.sparkSession.sparkContext.defaultParallelism
        overhead = _OVERHEAD_PASSES * self.n_postings + delay
        return bool(reads.select(F.col("n") > overhead).first()[0])

    def _nearly_best(
        self, terms: DataFrame, depth: int, min_quality: float
    ) -> DataFrame:
        """The best among the ``depth`` heaviest postings of each term, where that is good enough.

        A document outside all those heads scores at most the sum of their lightest weights, which
        bounds the best possible result. Queries that cannot be shown to reach ``min_quality`` of
        that bound are searched exactly.
        """
        long_lists = self.lengths.where(F.col("df") > depth)
        long = skew_join(
            self.postings, long_lists, "term", "left_semi", spread_by="doc_id"
        )
        heads = materialize(champion_lists(long, depth, by="tfidf").drop("rank"))
        candidates = match_terms(heads, terms).selectExpr(
            "query_id", "doc_id", "0D AS score"
        )
        found = materialize(
            top_k_per_query(self._add_weights(candidates.distinct(), terms), self.k)
        )

        lightest = heads.groupBy("term").agg(F.min("tfidf").alias("lightest"))
        ceilings = (
            skew_join(terms, materialize(lightest), "term", spread_by="query_id")
            .groupBy("query_id")
            .agg(F.sum(F.col("lightest") + RANKING_PRECISION).alias("ceiling"))
        )
        is_proven = F.sum("score") >= min_quality * F.sum(
            F.greatest("score", "ceiling")
        )
        checked = (
            found.join(ceilings, "query_id")
            .groupBy("query_id")
            .agg(is_proven.alias("good"))
        )
        proven = materialize(checked.where("good").select("query_id"))
        doubtful = materialize(terms.join(proven, "query_id", "left_anti"))
        exact = self.best(doubtful, depth * _TIER_RATIO)
        return found.join(proven, "query_id", "left_semi").unionByName(exact)

    def _add_weights(self, candidates: DataFrame, terms: DataFrame) -> DataFrame:
        """Add to each candidate's score what ``terms`` give it, looking up just those postings."""
        candidates = materialize(candidates)
        terms = terms.select("query_id", "term")
        probes = skew_join(
            candidates.drop("score"), terms, "query_id", spread_by="doc_id", reused=True
        )
        found = skew_join(
            self.postings,
            probes,
            ["term", "doc_id"],
            spread_by=(),
            spread_right_by="query_id",
        )
        return _sum_scores(
            candidates, found.selectExpr("query_id", "doc_id", "tfidf AS score")
        )


def _with_common_sets(known: DataFrame, cutoff: int) -> DataFrame:
    """Add to each query's terms a ``set_id`` for its common terms; null if it has none."""
    common_term = F.when(F.col("df") > cutoff, F.col("term"))
    common_terms = F.sort_array(
        F.collect_list(common_term).over(Window.partitionBy("query_id"))
    )
    set_id = F.when(F.size("common") > 0, _term_set_fingerprint(F.col("common"))).alias(
        "set_id"
    )
    return materialize(
        known.withColumn("common", common_terms).select(*known.columns, set_id)
    )


def _term_set_fingerprint(sorted_terms: Column) -> Column:
    """A 128-bit id for a set of terms, far shorter than a pasted passage."""
    return F.unhex(F.left(F.sha2(F.array_join(sorted_terms, " "), 256), F.lit(32)))


def _sum_scores(first: DataFrame, second: DataFrame) -> DataFrame:
    parts = first.unionByName(second)
    return parts.groupBy("query_id", "doc_id").agg(F.sum("score").alias("score"))
