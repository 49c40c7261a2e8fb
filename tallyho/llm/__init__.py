"""Preparing text corpora for language-model training.

Each module holds one operator as a function on DataFrames, and the job that
applies it to the stored tables as a function of ``(spark, base_dir)``.
"""
