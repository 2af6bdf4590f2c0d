"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. The rest of the library does not depend on this package.
"""
