"""Preparation of text corpora for language-model training: counts, filters, joins and packing."""
