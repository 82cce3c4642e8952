"""Workflows, organised by domain.

There are two kinds of entry point. A job takes its input and output paths. A query takes `(spark, tables)`,
where `tables` is a directory of raw Parquet tables, and returns a DataFrame; any intermediate files are
written to a new directory under `spark.checkpoint.dir`. Each domain's `sql` module provides plain SQL
equivalents of its exact queries, which the tests run on DuckDB.
"""
