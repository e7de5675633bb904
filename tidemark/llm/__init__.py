"""Operators that turn a raw text corpus into training data.

All operators handle edge cases the same way:

- Rows with a null id cannot be reported and are dropped.
- Rows with the same id are treated as one record. If they differ, the row whose content sorts
  highest is kept.
- Records with identical content but different ids are duplicates; the smallest id is canonical.
- Columns that an operator does not use have no effect on it, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Each text is processed in full. Task memory scales with the longest text, not the table size.

Multi-step operators run Spark jobs eagerly and materialize intermediate results as Parquet in
``spark.checkpoint.dir``. Use ``tidemark.storage.temporary_tables`` to clean them up.
"""
