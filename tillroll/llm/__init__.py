"""Operators for preparing text corpora that language models train on.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the stored tables. Nothing else in the library
imports this subpackage.
"""
