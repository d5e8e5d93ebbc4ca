"""Operators that turn raw web text into training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries``
applies them to the tables of a folder.
"""
