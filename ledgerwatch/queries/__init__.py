"""Predefined queries over a folder of tables, each a function of ``(spark, data_dir)``.

Queries that run a job write to a scratch folder and return the job's output. Queries that can be
expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference query, and the tests
compare the two results.
"""
