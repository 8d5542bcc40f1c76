"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, text is never truncated, and empty input produces empty output;
- documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text;
- rows with the same id and text are treated as one document, and each row gets that document's result;
- other columns are ignored or passed through unchanged, regardless of their names.
"""
