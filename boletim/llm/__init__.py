"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, vectors or web
pages; :mod:`boletim.llm.jobs` applies them to whole tables. Nothing else
in the library imports this subpackage.
"""
