"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with a string column ``text`` and, where they need to identify documents, an
integer ``doc_id``. Nothing else in the library depends on this subpackage.
"""
