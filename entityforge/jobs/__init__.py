"""Ready-made jobs over the standard source tables.

Every job takes a SparkSession and the folder holding the source tables as
Parquet files (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs
that write entities put them under a fresh run folder below the session's
output folder (see :func:`entityforge.sources.tables.output_root`).
"""
