"""Preparing text, page and vector tables for training language models.

Each module holds one operator with a general interface and the job that applies it to the stored
tables.  Nothing outside this package imports it.
"""
