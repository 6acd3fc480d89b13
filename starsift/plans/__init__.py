"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

A query that also writes data takes an optional output directory, which defaults to a new one under
the session's ``spark.checkpoint.dir``. The ``*_sql`` modules hold reference implementations in
plain DuckDB SQL, which the tests compare the queries against.
"""

from datetime import date

# Snapshot date of the four entity tables, and the default as-of date for these queries.
SNAPSHOT_DATE = date(2024, 6, 30)
