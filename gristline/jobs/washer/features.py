"""Dense features built from the sparse readings of each machine's three sensors."""

from pyspark.sql import DataFrame, SparkSession

from gristline.functions.arrays import to_double_array
from gristline.functions.numbers import weighted_score
from gristline.ml.moments import PrincipalComponents, moments
from gristline.operators.ordering import with_rolling_extremes
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import log
from gristline.sources.tables import load_table

MEASURES = ("temperature", "voltage", "flowrate", "frequency", "hardness", "speed")
MIN_MAX_COLUMNS = tuple(
    f"{agg}_{measure}" for measure in MEASURES for agg in ("min", "max")
)
LOOKAHEAD_ROWS = 10
NUM_COMPONENTS = 3


def washer_rolling_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's rolling min and max per machine over the current and next ten readings.

    Rows are dropped unless their window contains a value for all six measures.
    """
    readings = load_table(spark, tables, "washer_readings")
    rolling_df = with_rolling_extremes(
        readings, MEASURES, ["machine_id"], ["ts", "reading_id"], LOOKAHEAD_ROWS
    )
    return rolling_df.select("reading_id", "machine_id", "ts", *MIN_MAX_COLUMNS).dropna(
        subset=MIN_MAX_COLUMNS
    )


def washer_principal_components(spark: SparkSession, tables: str) -> DataFrame:
    """Project the twelve rolling features onto their first three principal components, without centring."""
    features = checkpoint_rows(
        washer_rolling_extremes(spark, tables).select("reading_id", *MIN_MAX_COLUMNS)
    )
    pca = PrincipalComponents.of(
        moments(features, to_double_array(MIN_MAX_COLUMNS), len(MIN_MAX_COLUMNS))
    )
    log.info(
        "Cumulative share of variance explained: %s",
        pca.cumulative_shares()[:NUM_COMPONENTS],
    )
    axes = enumerate(pca.axes.T[:NUM_COMPONENTS], 1)
    return features.select(
        "reading_id",
        *(
            weighted_score(dict(zip(MIN_MAX_COLUMNS, axis))).alias(f"pc{i}")
            for i, axis in axes
        ),
    )
