"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface: pseudonyms, source
mixing, sequence packing, exact vector search, near-duplicate and exact
duplicate detection, licence scans, edit-sensitive fingerprints, main-text
extraction, toxicity grading, web archives, ranked lexical search and vector
compression. ``queries`` applies them to whole tables.
"""
