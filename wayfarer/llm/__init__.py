"""Operators that turn raw text into language-model training data.

Each module holds one operator, ``jobs`` applies each to a folder's ``documents`` table,
and nothing outside this subpackage imports it.
"""
