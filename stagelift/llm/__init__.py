"""Operators that prepare a corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Each text is loaded in full. Task memory scales with the longest text, not the row count.
- Each input row produces its own result, so duplicate rows produce duplicate results and an empty
  input produces an empty output.
- Other columns pass through. An input column with the same name as an output column is replaced.
"""
