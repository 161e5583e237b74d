"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- rows with a null ``doc_id`` are excluded from results keyed by that column;
- duplicate rows each get the same result;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- an empty table produces an empty result with the usual schema.
"""
