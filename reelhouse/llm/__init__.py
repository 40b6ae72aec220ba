"""Preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to a folder of tables.
"""
