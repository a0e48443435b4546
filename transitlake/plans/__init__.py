"""Whole jobs. Each takes ``(spark, tables_dir)`` plus optional settings and
returns the job's result as a DataFrame; jobs that write (files, tables,
metric points, messages) do so before returning."""
