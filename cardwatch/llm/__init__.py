"""Preparing text corpora for language-model training, at any size, on Spark.

Each module holds one operator that takes and returns DataFrames.  ``jobs``
applies the operators to a folder of tables.
"""
