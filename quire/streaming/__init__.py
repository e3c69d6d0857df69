"""Structured Streaming jobs: ingest, redaction and usage totals as files land.

Every job writes through ``foreachBatch`` into one folder per micro-batch
(``batch_id=N``). A batch replayed after a restart rewrites its own folder
with the same rows, so the output never holds a batch twice, and progress
lives in the checkpoint folder. Readers keep, for each key, the rows of the
latest batch that carried it, so a file delivered again replaces its
earlier rows and cumulative aggregates show their last value.
"""
