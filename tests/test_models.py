"""Test semantic search, subject classification and ranking features on synthetic corpora."""

from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows
from wordloom import doc_word_count, read_table
from wordloom.models import ranker, thesaurus
from wordloom.models.subjects import SubjectModel
from wordloom.operators.search import extract_query_terms
from wordloom.operators.weights import build_index

TEXTS = brute_force.generate_topic_texts(160)


def build_test_index(spark, texts):
    return build_index(brute_force.corpus(spark, texts), len(texts))


def as_matrix(vectors_df, doc_ids):
    vectors_by_doc = dict(map(tuple, vectors_df.collect()))
    assert sorted(vectors_by_doc) == doc_ids
    return np.array([vectors_by_doc[doc] for doc in doc_ids])


def test_semantic_search_finds_same_topic_documents_without_query_terms(spark):
    queries = ["t0w1 t0w2", "t1w7", "nowhere", None]
    terms = extract_query_terms(brute_force.create_queries_df(spark, queries))
    hits = thesaurus.semantic_search(
        build_test_index(spark, TEXTS), terms, k=5
    ).collect()
    assert sorted((row.query_id, row.rank) for row in hits) == list(
        product((0, 1), range(1, 6))
    )
    for row in hits:
        doc_terms = set(brute_force.terms(TEXTS[row.doc_id]))
        assert row.doc_id.startswith(f"{row.query_id}-")
        assert row.via_term in doc_terms and doc_terms.isdisjoint(
            queries[row.query_id].split()
        )


def test_semantic_search_handles_term_in_half_of_documents(spark):
    texts = {f"with{i}": f"the half sea {'salt' * (i % 2)} own{i}" for i in range(20)}
    texts |= {f"like{i}": f"the sea salt like{i}" for i in range(5)}
    texts |= {f"other{i}": f"the hill other{i}" for i in range(15)}
    terms = extract_query_terms(brute_force.create_queries_df(spark, ["half"]))
    hits = thesaurus.semantic_search(
        build_test_index(spark, texts), terms, k=5
    ).collect()
    assert {row.doc_id for row in hits} == {f"like{i}" for i in range(5)}


def test_semantic_search_without_limits_returns_all_related_documents(spark):
    texts = {
        "seed": "asked near faint",
        "twin": "asked near",
        "close": "near",
        "apart": "other",
    }
    texts |= {f"far{i}": "faint" for i in range(5)}
    index = build_test_index(spark, texts)
    terms = extract_query_terms(brute_force.create_queries_df(spark, ["asked"]))
    strict_hits = thesaurus.semantic_search(index, terms, min_similarity=0.5).collect()
    all_hits = thesaurus.semantic_search(
        index, terms, n_similar=None, min_similarity=0
    ).collect()
    assert {row.doc_id for row in strict_hits} == {"close"}
    assert {row.doc_id for row in all_hits} == {"close", *(f"far{i}" for i in range(5))}


def test_thesaurus_prunes_terms_that_cannot_meet_similarity_threshold(spark):
    term_bounds = brute_force.table(
        spark, "term all_parts", [("rare", 1.0), ("frequent", 6.0)]
    )
    scales = brute_force.table(spark, "largest_part", [(0.001,), (0.01,)])
    assert_rows(
        thesaurus._prune_candidate_terms(term_bounds, scales, 0.05), [("frequent", 6.0)]
    )


def test_subject_model_distinguishes_thousands_of_classes(spark):
    labels = [(f"file{i}", f"subject{i}") for i in range(2500)]
    corpus = brute_force.corpus(
        spark, {doc: f"{subject} x{doc[-2:]}" for doc, subject in labels}
    )
    counts = doc_word_count(corpus)
    model = SubjectModel.fit(counts, brute_force.table(spark, "doc_id subject", labels))
    assert_rows(model.predict(counts, corpus), labels)


def test_saved_subject_model_classifies_new_documents(spark, tmp_path):
    labels = [(doc, f"theme {doc[0]}") for doc in TEXTS if "-" in doc] + [
        ("null", "theme 2")
    ]
    counts = doc_word_count(brute_force.corpus(spark, TEXTS))
    SubjectModel.fit(counts, brute_force.table(spark, "doc_id subject", labels)).save(
        str(tmp_path)
    )
    new_docs = brute_force.corpus(
        spark, {"x": "c0 t3w1 t3w2", "y": "unknown", "z": None}
    )
    predictions = SubjectModel.load(spark, str(tmp_path)).predict(
        doc_word_count(new_docs), new_docs
    )
    assert_rows(predictions, [("x", "theme 3"), ("y", "theme 2"), ("z", "theme 2")])


def test_only_judged_documents_are_scored_for_ranking_features(spark, monkeypatch):
    scored_docs = set()
    match_terms = ranker.match_terms

    def match_terms_spy(index, terms):
        scored_docs.update(row.doc_id for row in index.collect())
        return match_terms(index, terms)

    monkeypatch.setattr(ranker, "match_terms", match_terms_spy)
    expected = brute_force.scores(brute_force.index(TEXTS), "c0 c1")
    judged_docs = sorted(expected)[:3]
    pairs = brute_force.table(
        spark, "query_id doc_id", [(0, doc) for doc in judged_docs]
    )
    terms = extract_query_terms(brute_force.create_queries_df(spark, ["c0 c1"]))
    features = ranker.with_features(
        pairs, brute_force.corpus(spark, TEXTS), terms, len(TEXTS)
    )

    assert scored_docs == set(judged_docs) and len(expected) > 100
    scores = [(doc, np.log1p(expected[doc])) for doc in judged_docs]
    assert_rows(features.select("doc_id", "tfidf_score"), scores)
