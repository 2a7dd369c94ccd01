"""Classify documents by subject using complement naive Bayes on term presence.

Each subject's weights are estimated from the documents of all other subjects, which reduces bias
toward majority classes (Rennie, Shih, Teevan and Karger, 2003). Training is one count aggregation,
and the model stores only observed term-subject pairs, so it scales to any number of either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.functions.weights import rounded_score
from wordloom.operators.weights import document_frequency
from wordloom.scaling.joins import skew_join, join_broadcasting_hot_keys
from wordloom.scaling.scratch import materialize
from wordloom.sources.tables import read_table, write_table


@dataclass(frozen=True)
class SubjectModel:
    """``subjects`` has ``(subject, n_labels, base)``; ``weights`` has ``(term, subject, weight)``.

    Each in-vocabulary term in a document adds the subject's ``base`` and any ``weight`` to its score.
    """

    subjects: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls, term_counts: DataFrame, labels: DataFrame, smoothing: float = 1.0
    ) -> SubjectModel:
        """Train on ``(doc_id, subject)`` labels. Duplicate and conflicting labels all count."""
        label_counts = materialize(
            labels.dropna(subset="subject").groupBy("doc_id", "subject").count()
        )
        labelled_terms = skew_join(
            term_counts,
            label_counts,
            "doc_id",
            spread_by="term",
            spread_right_by="subject",
        )
        subject_term_counts = materialize(
            labelled_terms.groupBy("term", "subject").agg(F.sum("count").alias("own"))
        )
        term_totals = materialize(
            subject_term_counts.groupBy("term").agg(
                (F.sum("own") + smoothing).alias("all")
            )
        )
        weights = skew_join(
            subject_term_counts, term_totals, "term", spread_by="subject"
        ).select(
            "term",
            "subject",
            F.ln(F.col("all") / (F.col("all") - F.col("own"))).alias("weight"),
        )
        subject_sizes = label_counts.groupBy("subject").agg(
            F.sum("count").alias("n_labels")
        )
        subject_term_totals = subject_term_counts.groupBy("subject").agg(
            F.sum("own").alias("mass")
        )
        base = F.ln(
            term_totals.agg(F.sum("all")).scalar() - F.zeroifnull("mass")
        ).alias("base")
        subjects = subject_sizes.join(subject_term_totals, "subject", "left").select(
            "subject", "n_labels", base
        )
        return cls(materialize(subjects), materialize(weights))

    def predict(self, term_counts: DataFrame, documents: DataFrame) -> DataFrame:
        """Predict ``(doc_id, subject)`` for each row of ``documents``; ties favor frequent subjects.

        Documents with no in-vocabulary terms get the most frequent subject, or null if none exists.
        """
        tie_breakers = [-F.col("n_labels"), F.col("subject")]
        majority_subject, max_base_subject = self.subjects.agg(
            F.min_by("subject", F.struct(*tie_breakers)),
            F.min_by("subject", F.struct(-F.col("base"), *tie_breakers)),
        ).first()
        # Among subjects sharing no term with a document, only the one with the highest base can win.
        fallback_weights = self.weights.select(
            "term", F.lit(max_base_subject), F.lit(0.0)
        ).distinct()
        grouped_weights = self.weights.union(fallback_weights).groupBy(
            "term", "subject"
        )
        weights = grouped_weights.agg(F.sum("weight").alias("weight"))
        doc_terms = term_counts.select("term", "doc_id")
        weights = materialize(weights.join(document_frequency(doc_terms), "term"))
        # Broadcast the weights of frequent terms so they are aggregated map-side before the shuffle.
        weight_sums = (
            join_broadcasting_hot_keys(
                doc_terms, weights, "term", "df", spread_by="doc_id"
            )
            .groupBy("doc_id", "subject")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_terms"))
            .withColumn("n_known", F.max("n_terms").over(Window.partitionBy("doc_id")))
        )
        score = rounded_score(F.col("n_known") * F.col("base") + F.col("weight"))
        predictions = (
            skew_join(
                materialize(weight_sums), self.subjects, "subject", spread_by="doc_id"
            )
            .groupBy("doc_id")
            .agg(F.min_by("subject", F.struct(-score, *tie_breakers)).alias("subject"))
        )
        subject = F.coalesce("subject", F.lit(majority_subject)).alias("subject")
        return (
            documents.select("doc_id")
            .join(predictions, "doc_id", "left")
            .select("doc_id", subject)
        )

    def save(self, folder: str) -> None:
        """Save the model as ``subjects`` and ``weights`` tables, overwriting any existing ones."""
        write_table(self.subjects, filesystem.join(folder, "subjects"))
        write_table(self.weights, filesystem.join(folder, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SubjectModel:
        """Load a model written by ``save``."""
        table_paths = (
            filesystem.join(folder, name) for name in ("subjects", "weights")
        )
        return cls(*(read_table(spark, path) for path in table_paths))


def label_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(subject, n_labels, n_correct, accuracy)`` per subject, plus a null-subject total."""
    predicted = predictions.withColumnRenamed("subject", "predicted")
    label_counts = (
        labels.where(F.col("subject").isNotNull()).groupBy("doc_id", "subject").count()
    )
    n_correct = F.sum(
        F.when(F.col("predicted") == F.col("subject"), F.col("count")).otherwise(0)
    )
    return (
        label_counts.join(predicted, "doc_id", "left")
        .rollup("subject")
        .agg(F.sum("count").alias("n_labels"), n_correct.alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_labels"))
    )
