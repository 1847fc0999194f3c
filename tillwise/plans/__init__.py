"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Monetary values are exact decimals within a job and doubles in its result. Jobs that also publish
tables or models take an ``output`` directory, by default a new one under ``spark.checkpoint.dir``.
Each module has a ``*_sql.py`` reference implementation in DuckDB SQL that tests compare against.
"""
