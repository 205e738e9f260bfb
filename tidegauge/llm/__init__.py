"""Training data preparation for language models: filtering, deduplication, mixing, packing, storage and search.

Documents are DataFrames with ``doc_id`` (bigint) and ``text`` (string) columns. See ``README.md`` in this folder.
"""
