"""Preparing a text corpus for language-model training.

Each module holds one operator that works on any DataFrame with the columns it
names, and a function ``(spark, data_folder) -> DataFrame`` that applies it to
a stored table with the settings used in production.
"""
