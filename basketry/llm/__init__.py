"""Corpus-scale text and vector operators for preparing language-model training data."""
