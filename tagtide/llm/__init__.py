"""Operators that prepare a text corpus for training language models.

They read the ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates. Empty input produces empty output.
- Functions named ``with_...`` add one column, replacing any input column of the same name. Other functions return
  ``doc_id`` and their own output columns, and ignore any additional input columns.
"""
