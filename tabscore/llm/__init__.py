"""Operators that prepare language-model training data at scale.

Each module holds one operator with a general DataFrame interface and, at its end, the
job that applies it to the tables of a data folder.
"""
