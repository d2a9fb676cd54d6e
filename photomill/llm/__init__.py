"""Operators that prepare text for training language models.

Document operators read the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- a row with a null ``doc_id`` is treated as a regular document and sorts after all non-null ids;
- reports have one row per input row, including duplicates, and are empty for empty input;
- other columns are ignored or passed through regardless of their names, except that an output
  column replaces any input column with the same name.
"""
