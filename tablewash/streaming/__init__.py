"""Streaming jobs that clean data as new files arrive in a table's directory.

Each job processes the files added since its last run, updates its stored tables, stops, and returns
the current result. Rerun it with the same ``output_dir`` to resume; no rows are lost or duplicated
after a crash. ``files_per_batch`` limits the size of a micro-batch.
"""
