"""Operators that prepare text corpora for language-model training: tokenization,
deduplication, quality filtering, secret scanning, mixing, sharding and token files."""
