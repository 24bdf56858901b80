"""Preparing a text corpus for language-model training, one operator per module.

Every operator is a function over DataFrames with its own parameters; the functions of
``(spark, data_dir)`` beside them apply it to the stored tables.
"""
