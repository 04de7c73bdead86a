"""Operators that prepare a corpus as training data for language models.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They
share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full. Task memory scales with the longest text, not the table size.
- Every row is a separate document, even if its `doc_id` is null or duplicated. Null ids
  sort last.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
