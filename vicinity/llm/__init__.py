"""Operators that prepare text, vectors and web pages as training data.

Each module holds one operator with a general interface over DataFrames;
:mod:`vicinity.llm.queries` applies them to the tables of a data folder.
"""
