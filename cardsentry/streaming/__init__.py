"""Structured Streaming jobs.

Each job reads arriving rows with ``readStream``.  Jobs that need custom
per-batch work use ``foreachBatch``: a batch's outputs go to a folder named
by its batch id and a fresh attempt id, and readers take the newest complete
attempt of each batch, so the progress in the checkpoint plus those folders
give exactly-once results without deleting anything.  Deduplication uses the
streaming state store and append-only outputs use Parquet file sinks.  The
current result of a job is a read over its outputs.
"""
