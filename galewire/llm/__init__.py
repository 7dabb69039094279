"""Prepare text corpora for training language models. Nothing else in the library depends on this."""
