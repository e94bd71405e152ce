"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of an export folder.
"""
