"""Transformations from DataFrames to DataFrames.

They read and write no tables. Those that number rows, learn a model or join skewed keys run jobs when they are
called, and may keep intermediate results in the shared folder.
"""
