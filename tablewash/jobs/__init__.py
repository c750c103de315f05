"""Ready-to-run batch jobs.

Every job takes ``(spark, input_dir)``, where the directory holds one ``<table>.parquet`` per table,
and returns its result as a DataFrame. A job that writes tables or a report also takes
``output_dir`` and publishes them in ``<output_dir>/<job>``; by default it uses scratch space.

The ``*_sql`` modules contain the DuckDB reference queries that the jobs are tested against.
"""
