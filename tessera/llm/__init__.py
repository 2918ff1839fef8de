"""Preparation of text corpora for training language models: duplicates, contamination, language, quality,
personal data, page text, nearest neighbours and packing. Each module holds one operator; ``queries`` applies
them to a folder of tables."""
