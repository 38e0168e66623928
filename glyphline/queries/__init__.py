"""Predefined queries. Each takes ``(spark, data_dir)``, reads tables from that directory and returns a DataFrame.

Queries never write to ``data_dir``. A query that runs a job stores the job's output under
``spark.checkpoint.dir`` until the application ends, then reads that output back as its result.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
