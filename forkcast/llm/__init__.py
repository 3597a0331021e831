"""Training data preparation for language models: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package.
"""
