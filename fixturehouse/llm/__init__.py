"""Preparation of text corpora for language-model training: deduplication,
decontamination, quality, language, privacy, tokens and web archives."""
