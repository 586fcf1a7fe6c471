"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are passed through or ignored. Output columns overwrite input columns of the same name.
"""
