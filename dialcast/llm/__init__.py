"""Preparation of large text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of tables. Nothing else in the library
depends on this package.
"""
