"""Operators that prepare text collections for language-model training.

Each module holds one operator with its general interface and a thin query
``name(spark, tables_dir)`` that applies it to a whole Parquet table.
"""
