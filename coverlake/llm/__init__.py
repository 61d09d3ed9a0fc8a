"""Prepare text for training language models: filter, deduplicate, mix, count and encode it."""
