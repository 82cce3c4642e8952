"""Class imbalance across activities: reporting, stratified splitting and resampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.functions.arrays import to_double_array
from gristline.functions.numbers import percent_of
from gristline.jobs.motion.samples import AXES, load_samples
from gristline.operators.profiling import class_balance
from gristline.operators.sampling import (
    oversample,
    generate_smote_rows,
    undersample,
    with_stratified_holdout,
)

TEST_FRACTION = 0.25


def class_balance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each activity's sample count, share and balanced class weight, with overall imbalance statistics."""
    counts = expr("count(*) AS n_samples"), expr("count(DISTINCT source) AS n_sources")
    return class_balance(
        load_samples(spark, tables).groupBy("activity").agg(*counts), "n_samples"
    ).select(
        "activity",
        "n_samples",
        "n_sources",
        "share",
        percent_of("n_samples", "n_total").alias("percent"),
        "class_weight",
        "min_size",
        "max_size",
        "mean_size",
        "sd_size",
        "imbalance_ratio",
    )


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the samples into train and test sets, holding out exactly a quarter of each activity."""
    flagged = with_stratified_holdout(
        load_samples(spark, tables), "activity", "sample_id", TEST_FRACTION
    )
    return flagged.selectExpr(
        "sample_id",
        "activity",
        "class_test_size",
        "IF(is_test, 'test', 'train') AS split",
    )


def undersample_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly undersample each activity to the size of the smallest class."""
    return undersample(load_samples(spark, tables), "activity", "sample_id")


def oversample_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Oversample each activity to the size of the largest class by duplicating random samples."""
    samples = load_samples(spark, tables).drop("source")
    return oversample(samples, "activity", "sample_id").select(
        "sample_id", "copy_no", *AXES, "activity"
    )


def synthetic_minority_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the synthetic SMOTE samples needed for each activity to match the size of the largest class."""
    samples = load_samples(spark, tables).withColumn(
        "position_xyz", to_double_array(AXES)
    )
    synthetic_samples = generate_smote_rows(
        samples, "activity", "sample_id", "position_xyz"
    )
    axis_exprs = (f"position_xyz[{index}] AS {axis}" for index, axis in enumerate(AXES))
    return synthetic_samples.selectExpr("* EXCEPT (position_xyz)", *axis_exprs)
