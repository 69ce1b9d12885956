"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame or columns out); ``jobs`` applies them to stored tables and returns
compact digests of their results. Input rows are documents with ``doc_id`` and
``text``; a null text counts as empty, and columns that an operator does not
read never clash with the ones it makes.
"""
