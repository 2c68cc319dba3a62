"""Preparing text for training language models: sharding, filtering, duplicate
and leak removal, secret scans, tokenization and scoring.

Every module holds one operator.  An operator takes DataFrames; the functions
taking ``(spark, root)`` apply it to the tables stored under ``root``.
"""
