"""Operators for preparing text, page and embedding corpora for language-model training."""
