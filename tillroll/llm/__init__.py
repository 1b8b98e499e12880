"""Text corpus preparation for training: cleaning, deduplication, scoring, mixing and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as empty, empty
input produces an empty result, and added columns overwrite existing columns of the same name.
"""
