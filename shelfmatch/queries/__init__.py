"""Predefined queries over a folder of Parquet tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Jobs that write output use
scratch space; use ``shelfmatch.plans`` to persist it. Each module has a ``*_sql.py`` counterpart with
equivalent DuckDB SQL, and the tests compare their results.
"""
