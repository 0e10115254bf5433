"""Operators for preparing training corpora: filtering, deduplication, tokenizing and tagging.

Each module holds one operator with its general interface and a function of
``(spark, root)`` that runs it over the tables below ``root``.
"""
