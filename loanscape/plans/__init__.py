"""Batch jobs that write tables.

Each job takes a Spark session, the directory of its input tables and an optional output directory.
Inputs are read-only. Without an output directory, a job writes to a new directory under
``spark.checkpoint.dir``; pass the same directory again to rerun or resume the job.
"""
