"""Streaming jobs that incrementally process new Parquet files in a data directory's tables.

Each call processes all available data and returns the stored result. Calling it again with the
same ``output_dir`` resumes from the checkpoint. Late data is never dropped.
"""
