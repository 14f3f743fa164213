"""Every job and report as a function of ``(spark, data_dir)``, where ``data_dir`` is a directory of input tables.

Queries that write output use their optional ``store``, defaulting to a new one in the session's scratch directory.
They never write to ``data_dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which
the tests use as a reference implementation.
"""
