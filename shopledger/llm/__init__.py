"""Operators that prepare text for language-model training: quality, duplicates, privacy, mixing, tokens, search."""
