"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and, where it
matters, ``lang`` and ``source``): de-duplication, language identification, redaction,
quality rules, scoring, mixing, packing and token files. Operators read the columns they
name, ignore all others, and return only columns of their own.
"""
