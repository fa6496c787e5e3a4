"""Text corpus preparation for language model training: scoring, filtering, deduplication and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Operators that
add columns overwrite existing columns of the same name and preserve the rest. Nothing else in the
library depends on this package.
"""
