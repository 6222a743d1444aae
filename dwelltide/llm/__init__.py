"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages;
``queries`` applies them to the tables of a folder. Operators read only the
columns they name, so further columns of any name pass by unharmed.
"""
