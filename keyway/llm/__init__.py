"""Preparing text corpora for language-model training: filters, deduplication, tokenization, scoring."""
