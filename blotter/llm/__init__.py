"""Operators that prepare a text corpus for training language models.

Nothing else in Blotter imports this package. Its operators take DataFrames and column names and process texts without
truncation. Task memory is limited to one batch of rows, a bounded-size model and a few document-length arrays.
"""
