"""Corpus operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies each to the tables of a data folder. Documents are rows
with an integer ``doc_id`` and a ``text``; other columns pass through.
"""
