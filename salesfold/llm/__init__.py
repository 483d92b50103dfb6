"""Operators that prepare text corpora for language-model training.

Each module holds one operator on any table with an id and a text column;
``queries`` applies them to the corpus tables.
"""
