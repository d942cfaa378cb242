"""Text corpus preprocessing for language model training. See ``README.md`` in this folder.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this subpackage.
"""
