"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and, beside it, the job that
applies it to a data folder.
"""
