"""Streaming jobs that process deliveries to the warehouse.

Each job incrementally reads the files added since its last run and returns a cumulative result.
Rows in those files may be in any order. Rerun a job with the same `out_dir` to resume it, or
pass `poll_seconds`, where supported, to run it continuously until stopped.

Writes are idempotent: each is labelled with its micro-batch, so a batch replayed after a restart is
applied only once. Job state is kept in Spark's state store or in the job's own output tables.
"""
