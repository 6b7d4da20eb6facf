"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with a general interface. ``queries`` holds
the ready-made jobs over the corpus tables.
"""
