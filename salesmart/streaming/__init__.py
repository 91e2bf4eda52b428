"""Structured Streaming versions of the mart jobs.

Every stream reads raw Parquet files with the table's declared schema and
keeps its progress in a checkpoint folder, so a restart neither loses nor
repeats a micro-batch. State kept by ``foreachBatch`` is versioned by the
micro-batch id: keyed order and line state lives in order-id-range buckets
(``operators.buckets``), of which a batch rewrites only those it touches;
small dimension-sized tables live in a ``SnapshotStore``. A batch whose
version is already committed is skipped, and every step is idempotent, so a
replayed batch changes nothing. No watermark is set: late and re-sent rows
are handled by state, never dropped by a time limit.
"""
