"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and the query that applies it to a
whole table with production parameters. A query takes ``(spark, data_dir)`` like every other job.
"""
