"""Preparation of text corpora for language models: extraction, filtering, deduplication and tokenization.

The operators read ``doc_id`` (an integer) and ``text``, treating null text as an empty string. Except for filters,
they return one row per input row. Their output columns overwrite any input columns with the same name.
"""
