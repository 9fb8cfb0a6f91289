"""Preparation of text corpora for language-model training: filtering, deduplication,
redaction, scoring, archives, tokens and packing."""
