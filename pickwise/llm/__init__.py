"""Operators for preparing language-model training data: search, cleaning, deduplication, scoring.

Each module holds one operator as functions from DataFrames to a DataFrame;
:mod:`pickwise.llm.jobs` applies them to a folder of tables.
"""
