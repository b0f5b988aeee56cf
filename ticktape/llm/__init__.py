"""Preparing text corpora for language-model training.

Tables: ``documents`` (doc_id, text, lang, source, n_chars) and ``pages``
(page_id, url, html). Every operator works on DataFrames of any size; extra
columns are allowed everywhere and never read.
"""
