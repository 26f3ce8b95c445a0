"""Entry points that run each job and report on a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write data use their own scratch event log or warehouse under ``spark.checkpoint.dir``, so
they never touch production data. The jobs in ``playmart.plans`` and ``playmart.streaming`` run the same logic
against persistent storage.

Where a result can be expressed in SQL, a ``<QUERY>_SQL`` constant next to the query provides a simple DuckDB
reference implementation. The tests compare the two.
"""
