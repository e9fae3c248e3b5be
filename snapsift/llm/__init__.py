"""Operators that turn raw text and web pages into training data for language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; ``jobs``
applies them to a folder of tables.  Nothing else in the package imports this one.
"""
