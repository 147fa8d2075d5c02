"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- An operator that adds columns overwrites any input column with the same name as an output column.
  All other columns pass through, regardless of name.
- Texts are never truncated. A task holds a few megabytes of text at a time, or one longer text.
- Intermediate results are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
- Sampling is hash-based and deterministic, so reruns give the same results under any partitioning.

Nothing outside this package imports it.
"""
