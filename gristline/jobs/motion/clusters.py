"""Clustering of accelerometer samples and silhouette analysis of the activity labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, expr, lit, posexplode

from gristline.functions.arrays import argmax, to_double_array, level_index, level_name
from gristline.functions.numbers import l1_normalise
from gristline.jobs.motion.samples import AXES, load_samples
from gristline.ml.clustering import fit_clusters
from gristline.ml.examples import (
    ExampleShards,
    to_examples,
    map_tasks,
    merge_equal_rows,
)
from gristline.ml.silhouette import cluster_profiles
from gristline.operators.relational import apply_per_distinct_value
from gristline.plans.bounds import distinct_levels, literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import ensure_parallelism
from gristline.reporting import report

# (feature scaling variant, number of clusters) for each k-means run.
SWEEP_CONFIGS = (
    ("raw", 6),
    ("raw", 8),
    ("raw", 10),
    ("raw", 14),
    ("unit", 14),
    ("stretched", 14),
)
MIXTURE_COMPONENTS = 6
_RUN_SCHEMA = "task int, variant string, k int, n_samples bigint, inertia double, centres array<array<double>>"


def _build_sweep_examples(samples: DataFrame) -> DataFrame:
    """Build weighted training examples with one task per sweep configuration."""
    variants = {
        "raw": to_double_array(AXES),
        "unit": array(*l1_normalise(AXES)),
        "stretched": expr("array(10D * x, y, z)"),
    }
    task_features = posexplode(
        array(*(variants[variant] for variant, _ in SWEEP_CONFIGS))
    ).alias("task", "features")
    points = ensure_parallelism(
        checkpoint_rows(merge_equal_rows(samples, *AXES)), *AXES
    )
    return points.select(task_features, lit(0.0).alias("label"), "weight")


def motion_kmeans_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Fit k-means for several cluster counts and scalings, and return centres, sizes, inertia and silhouette scores."""
    points = _build_sweep_examples(load_samples(spark, tables))
    with ExampleShards(points) as shards:
        fitted = fit_clusters(
            shards, "kmeans", [(task, k) for task, (_, k) in enumerate(SWEEP_CONFIGS)]
        )
    models = {task: model for (task, _), model in fitted.items()}

    nearest_cluster = map_tasks(lambda task, x: models[task].nearest(x)[:, None])[
        0
    ].cast("int")
    profiles = cluster_profiles(
        checkpoint_rows(points.withColumn("cluster", nearest_cluster)), len(AXES)
    )
    runs = [
        (
            task,
            *SWEEP_CONFIGS[task],
            round(shards.sizes[task].weight),
            model.inertia,
            model.points.tolist(),
        )
        for task, model in models.items()
    ]
    return profiles.join(literal_table(spark, runs, _RUN_SCHEMA), "task").selectExpr(
        "variant",
        "k",
        "cluster",
        "n_samples",
        "bigint(size) AS size",
        *(
            f"centres[cluster][{index}] AS center_{axis}"
            for index, axis in enumerate(AXES)
        ),
        "inertia",
        "overall_silhouette AS silhouette",
    )


def motion_gaussian_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Soft-cluster sample directions with a six-component Gaussian mixture, skipping all-zero dropouts (no direction)."""
    nonzero_samples = load_samples(spark, tables).filter("x != 0 OR y != 0 OR z != 0")
    directions = nonzero_samples.select(
        "sample_id", lit(0).alias("task"), array(*l1_normalise(AXES)).alias("features")
    )
    points = checkpoint_rows(to_examples(directions, "features"))
    with ExampleShards(points) as shards:
        fitted = fit_clusters(shards, "mixture", [(0, MIXTURE_COMPONENTS)])

    # Zero-pad the memberships: with fewer distinct directions than components, the extra components are empty.
    raw_memberships = map_tasks(
        lambda task, x: fitted[task, MIXTURE_COMPONENTS].memberships(x)
    )
    memberships = F.slice(
        concat(raw_memberships, array_repeat(lit(0.0), MIXTURE_COMPONENTS)),
        1,
        MIXTURE_COMPONENTS,
    )

    def assign_clusters(df: DataFrame) -> DataFrame:
        return df.withColumn("memberships", memberships).withColumn(
            "cluster", argmax("memberships")
        )

    report(
        "Direction clusters",
        cluster_profiles(assign_clusters(points), len(AXES)).drop("task"),
    )
    return apply_per_distinct_value(
        directions, ["features", "task"], assign_clusters
    ).select("sample_id", "cluster", "memberships")


def activity_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Treat each activity as a cluster and compute its size, centroid and silhouette score."""
    points = checkpoint_rows(
        merge_equal_rows(load_samples(spark, tables), "activity", *AXES)
    )
    activities = distinct_levels(points, "activity")
    clustered_points = points.withColumns(
        {
            "task": lit(0),
            "cluster": level_index("activity", activities),
            "features": to_double_array(AXES),
        }
    )
    return cluster_profiles(clustered_points, len(AXES)).select(
        level_name("cluster", activities).alias("activity"),
        expr("bigint(size) AS n_samples"),
        *(expr(f"centre[{index}] AS mean_{axis}") for index, axis in enumerate(AXES)),
        "silhouette",
        "overall_silhouette",
    )
