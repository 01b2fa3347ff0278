"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own interface; `queries` holds one
function of (spark, data_folder) per operator, with the settings used on whole
tables. Nothing else in the library depends on this subpackage.
"""
