"""Predefined queries over a project's data directory, each a function of ``(spark, data_dir)``.

A plan wires :class:`~taxolink.sources.tables.Tables` to operators and jobs with their default
settings. Plans that write files use a new directory under ``spark.checkpoint.dir``; to choose
the output path, call the job in :mod:`taxolink.jobs` or :mod:`taxolink.streaming` instead.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
