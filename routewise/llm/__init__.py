"""Preparing text for language-model training: cleaning, deduplicating, tokenizing and packing documents.

Every operator takes DataFrames and returns DataFrames.  A ``*_job(spark,
data_dir)`` function beside it applies the operator to the ``documents`` or
``pages`` table of a folder with production parameters.
"""
