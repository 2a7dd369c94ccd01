"""Predict query-document relevance grades by regression on text features."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.weights import rounded_score
from wordloom.operators.search import match_terms
from wordloom.operators.weights import (
    compute_counts_and_lengths,
    inverse_document_frequency,
    weight_terms,
    with_tf,
)
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ordering import (
    SUM,
    aggregate_preceding,
    with_row_number,
    get_value_range,
)
from wordloom.scaling.scratch import materialize
from wordloom.sources.tables import read_table, write_table

MAX_GRADE = 3

# No feature identifies a specific term or document, so the model generalizes to unseen queries.
FEATURES = {
    "matches_at_all": "sign(n_found)",
    "terms_found": "ln(1 + n_found)",
    "share_of_query_found": "n_found / greatest(query_length, 1)",
    "tfidf_score": "ln(1 + score)",
    "occurrences": "ln(1 + n_hits)",
    "density": "sqrt(n_hits / greatest(length, 1))",
    "document_length": "ln(1 + length)",
    "terms_asked": "ln(1 + query_length)",
}

_INTERCEPT = "intercept"
_PAIR_KEYS = ["query_id", "doc_id"]


@dataclass(frozen=True)
class RankingModel:
    """A linear ranking model with an intercept and a coefficient for each of ``FEATURES``."""

    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, regularization: float = 1e-3) -> RankingModel:
        """Fit a single-pass ridge regression of ``grade`` on the output of ``with_features``."""
        if examples.isEmpty():
            return cls(dict.fromkeys([*FEATURES, _INTERCEPT], 0.0))
        train_df = examples.select(
            "grade", array_to_vector(F.array(*FEATURES)).alias("features")
        )
        ridge = LinearRegression(
            labelCol="grade", regParam=regularization, solver="normal"
        )
        model = ridge.fit(train_df)
        values = [*model.coefficients, model.intercept]
        # Round off floating-point noise from the summation order so that reruns are reproducible.
        return cls(
            {
                name: round(float(v), 7)
                for name, v in zip([*FEATURES, _INTERCEPT], values)
            }
        )

    def rank(self, candidates: DataFrame) -> DataFrame:
        """Replace the feature columns with ``predicted_grade`` and the per-query ``rank``."""
        weighted_features = (self.coefficients[name] * F.col(name) for name in FEATURES)
        raw_prediction = sum(
            weighted_features, start=F.lit(self.coefficients[_INTERCEPT])
        )
        clipped_grade = F.greatest(
            F.lit(0.0), F.least(raw_prediction, F.lit(MAX_GRADE))
        )
        predictions = candidates.withColumn(
            "predicted_grade", F.round(clipped_grade, 9)
        ).drop(*FEATURES)
        sort_keys = [rounded_score("predicted_grade").desc(), "doc_id"]
        return with_row_number(
            predictions, sort_keys, "rank", start=1, within="query_id"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a ``(feature, coefficient)`` table, overwriting any existing one."""
        names, values = zip(*self.coefficients.items())
        columns = {"feature": list(names), "coefficient": list(values)}
        write_table(spark.createDataFrame(pa.table(columns)), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RankingModel:
        """Load a model written by ``save``."""
        return cls(dict(map(tuple, read_table(spark, folder).collect())))


def with_features(
    pairs: DataFrame, corpus: DataFrame, terms: DataFrame, n_docs: int
) -> DataFrame:
    """Add ``FEATURES`` to ``(query_id, doc_id)`` pairs, whether or not they share a term."""
    pairs = materialize(pairs)
    term_counts, doc_lengths = compute_counts_and_lengths(corpus, terms)
    # Document frequencies need the full corpus; later steps only need the documents in ``pairs``.
    candidate_counts = skew_join(
        term_counts, pairs, "doc_id", "left_semi", spread_by="term", reused=True
    )
    index = weight_terms(
        with_tf(candidate_counts),
        inverse_document_frequency(term_counts, n_docs),
        reused=True,
    )
    match_stats = (
        match_terms(index, terms)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("*").alias("n_found"),
            F.sum("n").alias("n_hits"),
            F.sum("tfidf").alias("score"),
        )
    )
    query_lengths = terms.groupBy("query_id").agg(F.count("*").alias("query_length"))
    enriched = skew_join(
        pairs, doc_lengths, "doc_id", "left", spread_by="query_id", reused=True
    )
    enriched = skew_join(
        enriched, query_lengths, "query_id", "left", spread_by="doc_id"
    )
    stat_cols = ["n_found", "n_hits", "score", "length", "query_length"]
    feature_exprs = (
        f"double({formula}) AS {name}" for name, formula in FEATURES.items()
    )
    pair_stats = enriched.join(match_stats, _PAIR_KEYS, "left").fillna(0, stat_cols)
    return materialize(pair_stats.selectExpr(*pairs.columns, *feature_exprs))


def evaluate_ranker(ranked: DataFrame, baseline_grade: float) -> DataFrame:
    """Return one row of metrics comparing ranked pairs with their true ``grade``.

    ``squared_error`` is the mean squared error (MSE) over ``n_pairs``, and ``baseline_error`` is
    the MSE of always predicting ``baseline_grade``. ``ordered_share`` is the pairwise accuracy: how
    often the higher-graded of two documents for a query ranks first, ignoring equal grades. It is
    computed from running counts to avoid a self-join.
    """
    levels = ranked.withColumn("level", F.explode(F.lit(list(range(MAX_GRADE)))))
    levels = levels.where("grade >= level").selectExpr(
        "query_id", "level", "rank", "int(grade > level) AS better"
    )
    rank_range = get_value_range(ranked, "rank")
    pairwise_counts = (
        aggregate_preceding(
            levels, ["query_id", "level"], "rank", "better", SUM, "ahead", rank_range
        )
        .groupBy("query_id", "level")
        .agg(
            F.expr("sum(double(IF(better = 0, coalesce(ahead, 0), 0))) AS n_right"),
            F.expr("double(sum(better)) * sum(1 - better) AS n_cases"),
        )
    )
    error_metrics = ranked.agg(
        F.count("*").alias("n_pairs"),
        F.avg((F.col("predicted_grade") - F.col("grade")) ** 2).alias("squared_error"),
        F.avg((F.col("grade") - baseline_grade) ** 2).alias("baseline_error"),
    )
    pairwise_accuracy = pairwise_counts.selectExpr(
        "try_divide(sum(n_right), sum(n_cases))"
    ).scalar()
    return error_metrics.withColumn("ordered_share", pairwise_accuracy)
