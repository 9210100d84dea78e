"""Text preprocessing for language model training: cleaning, deduplication, scoring, packing and encoding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are dropped because they cannot be referenced;
- other columns are ignored, regardless of name, and are passed through by operators that return documents;
- empty input produces empty output.

Each operator documents how it handles duplicate rows and ties.
"""
