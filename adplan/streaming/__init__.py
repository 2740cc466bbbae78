"""Structured Streaming jobs: ingest setups, keep current reach, answer plan requests.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes through an
exactly-once path: the file sink's commit log, or ``foreachBatch`` writes
keyed by batch id, so a replayed batch overwrites its own output. Stopping
and restarting at any point gives the same final table.
"""
