"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (DataFrames in,
DataFrames or files out) and a short job of ``(spark, base_dir)`` that applies
it to a landed table.
"""
