"""Operators that turn raw text collections into language-model training data.

Each module holds one operator with its own general interface. ``queries``
applies them to the ``documents``, ``benchmark`` and ``pages`` tables of a
folder. Nothing else in the library imports this subpackage.
"""
