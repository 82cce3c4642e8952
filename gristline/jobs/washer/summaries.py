"""Summary statistics and chart data for the washer measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gristline.functions.dates import from_epoch_millis
from gristline.jobs.washer.features import MEASURES
from gristline.operators.charts import box_plot_summary, histogram
from gristline.operators.inference import normal_exceedance
from gristline.operators.profiling import summarise
from gristline.operators.quantiles import distribution, sketch_quartiles
from gristline.operators.relational import unpivot_values, union_all
from gristline.operators.sampling import sample_fraction
from gristline.plans.bounds import literal_table
from gristline.sources.tables import load_table

OVERVIEW_SAMPLE_FRACTION = 0.1
HOUR_MS = 3_600_000


def washer_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each measure, with the observed and fitted normal probabilities of exceeding 90% of its maximum."""
    value_counts = distribution(
        unpivot_values(load_table(spark, tables, "washer_readings"), MEASURES),
        "value",
        ["measure"],
    )
    maxima = value_counts.groupBy("measure").agg(expr("max(value) AS maximum"))
    observed_tail_prob = expr(
        "sum(IF(10L * value > 9L * maximum, n, 0)) / sum(n) AS tail_observed"
    )
    tail_df = (
        value_counts.join(maxima, "measure").groupBy("measure").agg(observed_tail_prob)
    )
    population_sd = expr("IF(minimum < maximum, sd * sqrt((n - 1) / n), NULL)")
    normal_tail_prob = normal_exceedance(
        expr("9 * maximum / 10"), col("mean"), population_sd
    )
    stats_df = (
        summarise(value_counts, ["measure"])
        .join(tail_df, "measure")
        .withColumn("tail_normal", normal_tail_prob)
    )
    return (
        literal_table(spark, zip(MEASURES), "measure string")
        .join(stats_df, "measure", "left")
        .fillna(0, ["n"])
    )


def approximate_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute fast approximate quartiles of each measure per machine."""
    return sketch_quartiles(
        load_table(spark, tables, "washer_readings"), MEASURES, ["machine_id"]
    )


def voltage_run_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return data for two voltage run charts: a 10% overview sample and the unsampled first hour."""
    readings = load_table(spark, tables, "washer_readings")
    start_ts = readings.agg(F.min("ts")).first()[0] or 0
    voltage_df = readings.filter("voltage IS NOT NULL")
    charts = {
        "overview": sample_fraction(voltage_df, "reading_id", OVERVIEW_SAMPLE_FRACTION),
        "hour": voltage_df.filter(f"ts > {start_ts} AND ts <= {start_ts + HOUR_MS}"),
    }
    output_cols = (
        "reading_id",
        "machine_id",
        from_epoch_millis("ts").alias("read_at"),
        "voltage",
    )
    return union_all(
        df.select(lit(chart).alias("chart"), *output_cols)
        for chart, df in charts.items()
    )


def hardness_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a water hardness histogram per machine, using the same bin edges for all machines."""
    return histogram(
        load_table(spark, tables, "washer_readings"), "hardness", ["machine_id"]
    )


def voltage_box_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute voltage box plot statistics per machine."""
    return box_plot_summary(
        load_table(spark, tables, "washer_readings"), "voltage", ["machine_id"]
    )
