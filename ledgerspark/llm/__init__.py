"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""
