"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames, and a job
``name(spark, base_path)`` that applies it to whole tables under ``base_path``.
"""
