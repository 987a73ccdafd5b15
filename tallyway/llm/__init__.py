"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

Documents are DataFrames with an integer `doc_id` and a `text`. Nothing else in the library depends
on this package.
"""
