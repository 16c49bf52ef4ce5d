"""Preparation of text corpora for training language models.

Every operator takes and returns Spark DataFrames and works on whole tables:
quality scoring, exact and near duplicates, repeated passages, tokenization,
packing, sharding, chat formatting, page text and embedding duplicates.
``queries`` applies them to the tables of a data folder.
"""
