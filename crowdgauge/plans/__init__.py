"""End-to-end jobs over the warehouse tables.

Every job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write data also
take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `_sql` module with DuckDB reference queries that define its jobs' expected results.
For approximate jobs, the queries return exact values. The tests validate the jobs against these queries.
"""
