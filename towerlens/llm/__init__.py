"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents, pages or
conversations, and a ``run_...`` function that applies it to the tables in a
folder. Nothing else in the library imports this package.
"""
