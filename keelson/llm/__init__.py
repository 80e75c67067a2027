"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, the query that applies
the operator to the stored tables.
"""
