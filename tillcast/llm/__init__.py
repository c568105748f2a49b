"""Turn a raw text corpus into training data for language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Text is never truncated.
- Every row is a document. Duplicate rows count as separate copies, and null IDs sort last.
- Empty input produces an empty result.
- Extra columns are ignored or passed through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
