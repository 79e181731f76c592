"""Operators that prepare text, web pages and embeddings as training data.

Every module holds one operator with a general interface on DataFrames and a
table-level job, a function of ``(spark, data_dir)``.
"""
