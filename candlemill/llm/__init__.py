"""Operators that prepare text for training language models: extraction, filtering, deduplication, mixing, packing."""
