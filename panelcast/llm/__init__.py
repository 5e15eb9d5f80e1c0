"""Operators that clean, label and encode text corpora for language-model training.

Each module holds one operator over a documents table; ``queries`` applies them
to the tables of a data folder.  Nothing outside this package imports it.
"""
