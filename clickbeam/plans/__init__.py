"""Named jobs: each reads the tables of one deployment folder and runs an
operator with the dashboard's standard parameters.

Every job is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds the tables as ``<name>.parquet``.  Where a job's result can be stated
in plain SQL, the statement sits beside it as ``<job>.sql`` (DuckDB dialect
over views named like the tables) and serves as an independent check.
"""
