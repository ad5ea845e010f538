"""Structured Streaming jobs over the status and incident logs.

Every job reads its log as a file stream with an explicit schema, keeps its
progress in a checkpoint folder, and writes each micro-batch to a folder named
after the batch id with dynamic partition overwrite. A batch replayed after a
restart therefore replaces its own output instead of adding to it, which keeps
the sinks exactly-once without a transactional table format.
"""
