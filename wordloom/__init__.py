"""TF-IDF indexing and keyword search on Apache Spark.

Exports the core API for indexing a corpus and scoring queries. See the subpackages for the rest.
"""

from wordloom.operators.postings import inverted_index
from wordloom.operators.search import match_postings, search, search_batch
from wordloom.operators.tokens import filter_terms, tokenize
from wordloom.operators.weights import (
    corpus_size,
    doc_word_count,
    document_frequency,
    inverse_document_frequency,
    term_frequency,
    tfidf,
    weight_terms,
)
from wordloom.session import build_session
from wordloom.sources.folders import TextFiles, count_documents, read_corpus
from wordloom.sources.records import (
    order_by_key,
    read_index,
    read_tf_table,
    write_scores,
    write_term_table,
)
from wordloom.sources.tables import read_table, write_by_term

__all__ = [
    "TextFiles",
    "build_session",
    "corpus_size",
    "count_documents",
    "doc_word_count",
    "document_frequency",
    "filter_terms",
    "inverse_document_frequency",
    "inverted_index",
    "match_postings",
    "order_by_key",
    "read_corpus",
    "read_index",
    "read_table",
    "read_tf_table",
    "search",
    "search_batch",
    "term_frequency",
    "tfidf",
    "tokenize",
    "weight_terms",
    "write_by_term",
    "write_scores",
    "write_term_table",
]
