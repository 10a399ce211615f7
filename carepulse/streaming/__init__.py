"""Structured Streaming jobs over landed operations-log and CRM files.

Each micro-batch is handled in ``foreachBatch`` and writes only folders named
after its batch id, computed from committed earlier batches and the batch's own
rows. A batch replayed after a failure therefore rewrites the same folders with
the same rows, and the stream's checkpoint resumes exactly where it stopped.
"""
