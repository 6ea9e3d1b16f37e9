"""Operators that turn raw documents and web pages into language-model training data.

Nothing else in the library imports this subpackage.
"""
