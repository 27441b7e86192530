"""Batch jobs that persist their results and can be safely interrupted and rerun at any point.

Each job has an entry point `run_name(spark, data_dir, out_dir=None)` that returns its stored
output. If `out_dir` is omitted, it writes to a new directory under `spark.checkpoint.dir`.
"""
