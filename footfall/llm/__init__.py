"""Preparation of text corpora for language-model training.

Operators take and return DataFrames and know no table names; ``jobs`` applies
them to the stored ``documents`` and ``pages`` tables with production settings.
"""
