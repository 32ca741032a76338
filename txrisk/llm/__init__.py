"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns, and follow these rules:

- Rows with a null `doc_id` are ignored.
- Rows are deduplicated by `doc_id`, keeping the lexicographically smallest text.
- Null text is treated as an empty string, and input text is never truncated.
- Invalid UTF-8 bytes are decoded as the replacement character, U+FFFD.
- Other columns are never read, regardless of their names. Operators that return the documents
  themselves pass those columns through unchanged.
- Empty input produces an empty result with the usual schema.
"""
