"""Operators that turn a corpus of documents into training data for a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns; some also use ``lang`` and ``source``.
Unless documented otherwise:

- a word is a sequence of characters other than ASCII whitespace;
- null text is treated as empty, and long texts are never truncated;
- rows with a null ``doc_id`` cannot be referenced and are dropped;
- duplicate rows, even with the same ``doc_id``, each produce an output row;
- different texts with the same ``doc_id`` are evaluated, filtered and redacted independently, but
  share their removed passages, near-duplicate group and weak label;
- extra columns are ignored regardless of name, and filters pass them through;
- empty input produces empty output.
"""
