"""Operators for preparing language-model training data at scale.

Each module holds one operator over plain tables of documents, web pages or
benchmark items. Operators take DataFrames and column names, work on whole
texts and every row, and return DataFrames. Nothing else in the library
imports this package.
"""
