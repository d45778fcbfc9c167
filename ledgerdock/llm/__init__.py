"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Words are delimited by ASCII whitespace.
- Each input row produces one output row, even if its id is null or duplicated. Empty input produces empty output.
- Extra columns are passed through. An output column replaces any input column with the same name.
"""
