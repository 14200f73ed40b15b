"""Preparing text corpora for training language models.

Operators for corpora of any size: licence notices, byte-level BPE, benchmark
decontamination, main text of web pages, near-copy search, quality rules, token
counts, language-model scores, line deduplication and language identification.
Each takes a DataFrame and column names and returns a DataFrame; ``queries``
applies them to the tables of a data folder.
"""
