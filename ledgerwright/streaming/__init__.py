"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a ledger with streaming postings or source documents, and a dedicated store. It
returns a writer for the caller to start with any trigger.

Postings can arrive months late and must not be dropped, so no job uses a watermark. Aggregates
whose cardinality is bounded by the calendar use Spark's state store. State that grows with the
ledger is stored in the job's own tables, and each batch reads only the key ranges it can affect.
"""
