"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``corpus_jobs`` has one function of ``(spark, folder)`` per operator.
"""
