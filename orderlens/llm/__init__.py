"""Preparation of text corpora for language-model training: scoring, filtering, joining, packing."""
