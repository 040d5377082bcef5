"""Predefined queries over a folder of standard tables, each a function of ``(spark, folder)``.

They demonstrate how to compose the jobs and operators. Any query output is written to a new path in
the shared folder. Each ``*_sql`` module holds the DuckDB reference SQL for the corresponding query
module; the tests compare their results.
"""
