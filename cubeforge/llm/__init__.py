"""Preparing training text at scale: quality, duplicates, mixing, packing.

Each module holds one operator, a function from DataFrames to DataFrames with
its parameters, and the ready-made job ``(spark, folder)`` that applies it to
the ``documents`` (or ``embeddings``) table of a folder.
"""
