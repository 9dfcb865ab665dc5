"""Operators that prepare text corpora for training language models.

Each module holds one operator, usable on any DataFrame; ``jobs`` applies them
to the stored tables with production parameters.
"""
