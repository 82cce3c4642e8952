"""Exploratory analysis and feature encoding for accelerometer samples."""

from pyspark.sql import DataFrame, SparkSession

from gristline.functions.arrays import level_index, one_hot
from gristline.functions.numbers import l1_normalise
from gristline.ml.encoding import min_max_scale
from gristline.operators.charts import pairwise_histogram
from gristline.plans.bounds import collect_bounded
from gristline.sources.tables import load_table

AXES = ("x", "y", "z")


def load_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Load the labelled motion samples from a directory of raw tables."""
    return load_table(spark, tables, "motion_samples")


def motion_feature_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Index and one-hot encode activities by descending frequency, then L1-normalise and min-max scale the axes."""
    samples = load_samples(spark, tables)
    activity_counts = dict(
        collect_bounded(samples.groupBy("activity").count(), "activities")
    )
    activities = sorted(
        activity_counts, key=lambda activity: (-activity_counts[activity], activity)
    )
    norm_cols = dict(zip((f"{axis}_norm" for axis in AXES), l1_normalise(AXES)))
    normalised = samples.withColumns(norm_cols)
    return normalised.select(
        "sample_id",
        level_index("activity", activities).alias("activity_index"),
        one_hot("activity", activities[:-1]).alias("activity_vector"),
        *norm_cols,
        *(
            scaled.alias(f"{axis}_scaled")
            for axis, scaled in zip(AXES, min_max_scale(normalised, list(norm_cols)))
        ),
    )


def motion_pair_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 10x10 histogram per activity for each pair of axes, as an alternative to scatter plots."""
    return pairwise_histogram(load_samples(spark, tables), AXES, ["activity"])
