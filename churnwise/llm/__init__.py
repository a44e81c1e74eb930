"""Operators that turn a text corpus into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of Parquet tables. Nothing outside this package imports it.
"""
