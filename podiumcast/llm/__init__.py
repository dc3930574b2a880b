"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, every operator and pipeline stage

- treats null text as empty and never truncates long text;
- passes a null ``doc_id`` through and produces identical results for duplicate rows;
- ignores extra columns regardless of name, or passes them through if it returns full rows;
- returns empty output for empty input.

The rest of the library does not depend on this subpackage.
"""
