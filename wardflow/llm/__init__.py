"""Prepare text corpora and their embeddings for training language models.

Every operator takes and returns DataFrames. ``queries`` applies them to a directory of Parquet tables.
"""
