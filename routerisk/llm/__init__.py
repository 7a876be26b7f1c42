"""Operators that prepare text corpora for training language models.

Each operator is a module that works on DataFrames; `queries` applies them to a directory of tables. Nothing else in
the library depends on this package.
"""
