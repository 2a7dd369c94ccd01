"""Operators that take and return DataFrames. They share the following schemas:

corpus      ``doc_id, text``; a document may span many rows, ordered by ``line_offset``
counts      ``term, doc_id, n``
index       ``term, doc_id, tfidf``; ``build_index`` also keeps ``n, tf, df, idf``
queries     ``query_id, text``
terms       ``query_id, term``; the distinct terms of each query, from ``extract_query_terms``

IDs may be of any atomic type and are never null.
"""
