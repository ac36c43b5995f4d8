"""Restartable incremental ingestion with Structured Streaming.

Landed rows arrive as Parquet files in a landing folder.  Each stream reads
them with a declared schema, keeps its progress in a checkpoint folder, and
writes every micro-batch with ``foreachBatch`` into its own
``batch=<id>`` folder, overwritten on a retry: a replayed batch replaces
itself, so nothing is lost or stored twice across stops and restarts.
State (stored keys and watermarks) is read from the already written
batches, excluding the batch being written.
"""
