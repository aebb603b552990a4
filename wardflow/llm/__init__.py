"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text` column. Unless documented otherwise:

- Every input row is returned exactly once, with result columns added. Other columns pass through, but an input column
  with the same name as a result column is overwritten.
- Null text is treated as an empty string, text is never truncated, and empty input produces an empty result.
- Duplicate rows get the same result. Rows with the same ID but different text are each evaluated on their own text.
- Null IDs sort last.

Intermediate tables are checkpointed under `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
