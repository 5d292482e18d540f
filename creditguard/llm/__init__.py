"""Operators that prepare text collections for language-model training.

Each module holds one operator on DataFrames of documents or embeddings, plus the
query over a table folder that applies it with production settings.
"""
