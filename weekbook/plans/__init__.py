"""Batch jobs. Each takes a SparkSession and a data directory, and returns decimals as doubles.

Jobs that write output also take ``output_dir``. If it is omitted, they write to a new directory
under the cluster's shared directory.
"""
