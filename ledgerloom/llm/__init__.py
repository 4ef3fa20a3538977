"""Prepare a text corpus for training language models: filter, deduplicate, mix, pack and encode."""
