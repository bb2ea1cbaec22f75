"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them, with production parameters, to the tables of a
source folder.  Operators read only the columns they are told to use, so
extra columns never clash with theirs, and return the row key with their own
results.
"""
