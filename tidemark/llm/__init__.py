"""Preparing text corpora for language-model training: filtering, deduplication, mixing, tokens.

Each module holds one operator with its own general interface; ``jobs`` holds the named jobs over a
folder of tables. Nothing else in the library imports this package.
"""
