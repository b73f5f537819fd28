"""Preparation of training corpora: filtering, deduplication, mixing, tokenising and search.

Each module holds one operator as functions from DataFrames to DataFrames,
together with the jobs of ``(spark, tables_dir)`` that apply it to a whole table.
"""
