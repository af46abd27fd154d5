"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job use a new store in the shared directory and do not modify the data directory.
Each module's companion `<module>_sql.py` holds equivalent DuckDB SQL for the queries that SQL can express.
"""
