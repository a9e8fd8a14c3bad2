"""Operators that prepare a text corpus for training language models.

Every operator reads texts without truncation and returns no rows for empty input. Its docstring
describes how it handles nulls, empty texts, ties, duplicate rows and column name collisions.

Nothing else in Tillbook depends on this package.
"""
