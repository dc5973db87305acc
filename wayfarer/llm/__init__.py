"""Operators that prepare text for training language models, on Spark DataFrames."""
