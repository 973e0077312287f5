"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and encoding.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, and columns that an operator does not reference never affect its behavior. Nothing else in
the library depends on this package.
"""
