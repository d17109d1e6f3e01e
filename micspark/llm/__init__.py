"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Every input row is a separate document (or page, or vector), even if its id is null or duplicated.
- "First" means the smallest id, with null ids last.
- Null text is treated as empty. An empty input gives an empty result with the usual schema.
- Columns that an operator does not reference are ignored, regardless of their names.
"""
