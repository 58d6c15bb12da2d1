"""Text corpus and embedding preprocessing for language model training.

Each module provides one operator, as a DataFrame transformation or a column function. ``jobs``
applies them to a directory of tables. Nothing else in the library depends on this subpackage.
"""
