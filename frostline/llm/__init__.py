"""Text preprocessing for LLM training: filtering, deduplication, scoring, tokenization, packing and sharding.

Operators take *documents*: rows with an integer `doc_id`, a `text` column and any other columns. Null text is
treated as empty. Columns added by an operator overwrite input columns of the same name; no other column names are
reserved. Nothing outside this package depends on it.
"""
