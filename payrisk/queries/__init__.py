"""Predefined queries over a warehouse directory. Each query takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory under ``spark.checkpoint.dir``. To choose the paths yourself,
call the jobs in ``payrisk.plans`` and ``payrisk.streaming``. The ``*_sql`` modules contain equivalent DuckDB SQL,
which the tests use as a reference.
"""
