"""Batch jobs that read a source directory and write tables to a target directory or a database.

Every job is safe to interrupt and rerun. Without a target, it writes to a new directory under
``spark.checkpoint.dir``. If the target is the source, reports on that directory see its results.
"""
