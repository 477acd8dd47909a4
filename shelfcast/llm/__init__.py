"""Corpus preparation for language-model training: extraction, filtering, mixing and encoding.

In addition to their own documented behaviour, all operators follow these conventions:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Each input row is a separate document, even if its id is null or the row is a duplicate.
- Empty input produces an empty table with the usual output schema.
- Extra columns are allowed. Operators that add columns or filter rows pass them through, though an
  output column overwrites an input column of the same name. Other operators ignore them.
"""
