"""Structured Streaming jobs over landing directories.

Each job processes the available files and then stops. When restarted with the same output
directory, it resumes from its checkpoint. ``files_per_batch`` limits the size of a micro-batch.

Ledger rows can arrive arbitrarily late, so no watermark could bound Spark's state store. Per-loan
state is therefore kept in Parquet tables alongside the results, where it can be pruned by period,
and state and results are committed together. Results do not depend on file order or on
micro-batch boundaries.
"""
