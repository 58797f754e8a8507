"""The checks and reports, one package per subject.

In each package, `queries` holds the predefined jobs that take `(spark, data_dir)`, and
`duckdb_sql` holds the equivalent SQL that the tests use as a reference. The other modules take
and return DataFrames.
"""
