"""Preparation of text corpora for language-model training: filtering, deduplication, tokenizing, packing and archives."""
