"""Ad hoc SQL queries over the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gristline.operators.custom import run_sql
from gristline.plans.bounds import literal_table
from gristline.sources.tables import load_table, locate_table, read_table

# Compare each sensor table's group size imbalance (largest / smallest) with its maximum allowed ratio.
GROUP_BALANCE_SQL = """
    SELECT sizes.*, largest / smallest AS ratio, largest / smallest > tolerated_ratio AS is_too_uneven
    FROM (
        SELECT table_name, count(*) AS n_groups, min(n) AS smallest, max(n) AS largest, avg(n) AS mean_size,
               stddev_samp(n) AS sd_size
        FROM (
            SELECT 'motion_samples' AS table_name, count(*) AS n FROM motion_samples GROUP BY activity
            UNION ALL
            SELECT 'washer_readings', count(*) FROM washer_readings GROUP BY machine_id
        ) AS counts
        GROUP BY table_name
    ) AS sizes
    JOIN tolerances ON tolerances.table_name = sizes.table_name
"""
MAX_IMBALANCE_RATIOS = {"motion_samples": 5.0, "washer_readings": 50.0}


def query_tables(
    spark: SparkSession, query: str, source: str, names: Sequence[str]
) -> DataFrame:
    """Run a SELECT query over the named raw tables in a directory or database."""
    return run_sql(
        spark,
        query,
        **{
            name: read_table(spark, locate_table(spark, source, name), name)
            for name in names
        }
    )


def sql_over_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Measure group size imbalance in the two sensor tables using nested SQL and a small lookup table."""
    tolerances = literal_table(
        spark, MAX_IMBALANCE_RATIOS.items(), "table_name string, tolerated_ratio double"
    )
    sensor_tables = {
        name: load_table(spark, tables, name) for name in MAX_IMBALANCE_RATIOS
    }
    return run_sql(spark, GROUP_BALANCE_SQL, tolerances=tolerances, **sensor_tables)
