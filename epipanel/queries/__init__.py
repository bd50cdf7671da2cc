"""Predefined queries over a directory of landed tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
tables also accept an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`.
Defaults for other parameters, such as the checks' `limits`, are defined in `inputs`.

Most modules have a companion `_sql` module with a reference implementation in plain DuckDB SQL.
The SQL favours clarity over performance, and the tests compare each query's results against it.
"""
