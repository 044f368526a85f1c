"""Operators that clean, measure and pack text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
``documents`` and ``pages`` tables with production settings.  Nothing outside
this subpackage imports it.
"""
