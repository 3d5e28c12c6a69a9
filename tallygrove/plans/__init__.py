"""Named queries over a directory of Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns one DataFrame. Plans that wrap a job write its output to a
new directory under ``spark.checkpoint.dir``; call the job directly to choose the output directory.

Where a plan can be expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and
the tests compare the two results.
"""
