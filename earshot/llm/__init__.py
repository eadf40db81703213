"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns DataFrames.  Text-heavy loops run
as NumPy code over Arrow batches inside Spark tasks; counting, grouping and
joining is left to Spark.
"""
