"""Operators for preparing language-model training data: filtering, deduplication, privacy, packing.

Each module holds one operator with its general interface and a function of
``(spark, data_dir)`` that applies it to a whole table of the data folder.
Nothing else in the library imports this package.
"""
