"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns may have
any name: each operator documents whether it passes them through or drops them. An input column
with the same name as an output column is overwritten.
"""
