"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (or web pages) as a
function from DataFrame to DataFrame; :mod:`lakegrid.llm.jobs` runs each of
them over a folder of tables.
"""
