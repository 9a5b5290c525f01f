"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors;
``queries`` applies them to a folder of source tables.
"""
