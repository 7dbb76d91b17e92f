"""Operators that prepare text and embedding tables for training language models.

Each module holds one operator with a general interface, plus the query that
applies it to a dataset folder's ``documents`` or ``embeddings`` table.
"""
