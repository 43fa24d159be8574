"""Preparation of language-model training corpora: cleaning, deduplication, mixing and encoding."""
