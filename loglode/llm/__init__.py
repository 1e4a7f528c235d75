"""Text corpus preparation for language-model training. Nothing else in loglode depends on this subpackage.

Operators take a documents table with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- Null text is treated as empty, and long text is never truncated.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
