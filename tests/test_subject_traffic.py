"""Tests for classifying documents with a model that is too large to broadcast."""

from tests import brute_force
from tests.comparison import assert_rows
from tests.traffic import shuffled_rows
from wordloom import doc_word_count
from wordloom.models.subjects import SubjectModel
from wordloom.scaling.joins import BROADCAST_BYTES_KEY
from wordloom.scaling.scratch import materialize


def test_common_terms_are_scored_without_shuffle(spark, settings):
    common_text = " ".join(f"c{i}" for i in range(30))
    texts = {f"d{i}": f"{common_text} s{i % 2} own{i}" for i in range(200)}
    labels = [(f"d{i}", f"s{i % 2}") for i in range(200)]
    counts = materialize(doc_word_count(brute_force.corpus(spark, texts)))
    model = SubjectModel.fit(counts, brute_force.table(spark, "doc_id subject", labels))
    settings(
        {BROADCAST_BYTES_KEY: "8000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with shuffled_rows(spark) as shuffle_counts:
        assert_rows(model.predict(counts, brute_force.corpus(spark, texts)), labels)
    assert max(shuffle_counts) < 10 * len(texts)
