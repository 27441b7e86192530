"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

The rest of the library does not depend on this package.
"""
