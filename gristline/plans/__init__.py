"""Spark plan utilities: lineage truncation, size checks, parallelism and tree reduction."""
