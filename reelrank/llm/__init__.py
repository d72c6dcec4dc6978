"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents (or chat turns) and
states its method, its results for odd input and its limits.  ``jobs`` applies
the operators to the tables of a data folder.
"""
