"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the migration tables under
``data_dir`` and returns a DataFrame. Queries that write (quarantines, stored
models, streaming sinks) put their outputs in a fresh folder under the
session's shared checkpoint folder. Where a query's result can be stated in
SQL, the module holds that SQL as a constant; the test-suite runs it in
DuckDB over the same Parquet files and compares.
"""
