"""Preparing text corpora for language-model training: duplicates, personal data, scores and mixing."""
