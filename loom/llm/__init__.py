"""Operators that prepare a text corpus for training language models:
decontamination, line and near-duplicate removal, quality, toxicity, secret,
license and URL filters, and sampled subword encoding.

Each operator is a module with a general interface on DataFrames;
``loom.llm.queries`` applies them to the tables of one folder.
"""
