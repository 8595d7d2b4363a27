"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with the same id and text are one document, and each of them gets that document's result.
  Rows that share only the id are different documents.
- Rows with a null id are excluded from cross-document comparisons and produce no matches.
- Other columns pass through unchanged, unless a result column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
