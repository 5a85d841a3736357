"""Batch jobs. Each takes a SparkSession and the directory of the input tables, and returns a report.

Jobs that write output also take `out_dir`. Rerun a job with the same directory to resume after an interruption.
If `out_dir` is omitted, the job writes to a new directory under `spark.checkpoint.dir`.
"""
