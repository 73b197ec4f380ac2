"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""
