"""Preparation of language-model training text: language, duplicates, contamination, privacy, mixing, sharding."""
