"""Preparing text corpora for language-model training: filter, dedupe, mix, pack, shard."""
