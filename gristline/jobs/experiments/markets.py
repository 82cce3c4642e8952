"""Statistical comparisons of customer age and usage across markets."""

from pyspark.sql import DataFrame, SparkSession

from gristline.jobs.request_log import read_deduplicated_requests
from gristline.operators.charts import density_curve
from gristline.operators.inference import pairwise_t_tests


def pairwise_mean_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run Student's and Welch's t-tests on mean age and usage for each pair of markets."""
    measures = ["age", "num_streams"]
    return pairwise_t_tests(
        read_deduplicated_requests(spark, tables, "country", *measures),
        measures,
        "country",
    )


def age_density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each market's age density curve for use in a violin plot."""
    requests = read_deduplicated_requests(spark, tables, "country", "age").dropna(
        subset=["country"]
    )
    return density_curve(requests, "age", ["country"])
