"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, pages or vectors;
``jobs`` applies them to whole tables in a folder.
"""
