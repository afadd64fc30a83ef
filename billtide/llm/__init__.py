"""Operators that prepare text corpora for training language models.

Each module holds one operator over ordinary DataFrames. ``billtide.llm.queries`` applies them to the
tables of a folder.
"""
