"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` (bigint) and `text`, or of web pages with `page_id`,
`url` and `html`. Each operator documents its own edge cases, and all follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Extra columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Results are deterministic for the same rows and settings, regardless of partitioning, core count or retries.
"""
