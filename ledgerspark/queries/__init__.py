"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Supported datasets are listed in :mod:`ledgerspark.sources.datasets`. Queries that write output use
a new scratch folder. To set the output path, call the job in :mod:`ledgerspark.plans` directly.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The tests compare
their results.
"""
