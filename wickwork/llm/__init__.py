"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row is a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result.
- Other columns are never read, so their names cannot cause collisions. Reports omit them;
  functions that return documents pass them through.

Nothing else in the library depends on this package.
"""
