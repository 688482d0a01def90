"""Preparation of language-model training text on Spark.

Each module holds one operator as a function over DataFrames, and a query of
``(spark, data_dir)`` that applies it to a whole table of documents or vectors.
"""
