"""Preparation of text corpora for language-model training: extract, filter, mix and tokenize."""
