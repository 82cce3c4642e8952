"""Sampling, splitting and class balancing. The same seed selects the same rows regardless of partitioning."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    row_number,
    struct,
)

from gristline.functions.draws import Seed, random_index, uniform
from gristline.functions.literals import quoted
from gristline.operators.neighbors import nearest_rows
from gristline.operators.ordering import with_position, with_running_totals
from gristline.operators.relational import join_null_safe
from gristline.plans.bounds import broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import get_shuffle_partitions

BUCKETS_PER_PARTITION = 4


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: Seed = 0
) -> DataFrame:
    """Take a Bernoulli sample by `key` with probability `fraction`."""
    return df.filter(uniform(key, seed=seed) < fraction)


def with_holdout(
    df: DataFrame, key: str | Sequence[str], test_fraction: float, seed: Seed = 0
) -> DataFrame:
    """Add `is_test`, true for approximately `test_fraction` of the keys."""
    return df.withColumn(
        "is_test",
        uniform(*([key] if isinstance(key, str) else key), seed=seed) < test_fraction,
    )


def with_folds(
    df: DataFrame, key: str, test_fraction: float, folds: int, seed: Seed = 0
) -> DataFrame:
    """Randomly assign `is_test` and a 0-based `fold`, without stratification."""
    fold = random_index(folds, key, seed=f"{seed}:fold").cast("int")
    return with_holdout(df, key, test_fraction, seed).withColumn("fold", fold)


def random_split(
    df: DataFrame, key: str, weights: Sequence[float], seed: Seed = 0
) -> list[DataFrame]:
    """Split all rows into disjoint DataFrames with sizes approximately proportional to `weights`."""
    rand = uniform(key, seed=seed)
    bounds = [0, *itertools.accumulate(weights)]
    return [
        df.filter((rand >= a / bounds[-1]) & (rand < b / bounds[-1]))
        for a, b in itertools.pairwise(bounds)
    ]


def _bucket(df: DataFrame, rand: Column) -> Column:
    return floor(
        rand * (BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    )


def with_random_position(
    df: DataFrame, by: Sequence[str], key: str, seed: Seed = 0
) -> DataFrame:
    """Add each row's 0-based `position` in a random permutation of its group, and the `group_size`."""
    rand = uniform(key, seed=seed)
    return with_position(df, by, [rand, key], _bucket(df, rand))


def with_random_quota(
    df: DataFrame,
    label: str,
    key: str,
    quota_fn: Callable[[Column], Column],
    seed: Seed = 0,
) -> DataFrame:
    """Add `quota`, computed from the class size, and `is_chosen`, true for exactly that many rows per class.

    The rows with the lowest random values are selected. Per-bucket counts identify the bucket containing each
    class's cutoff, and only that bucket is sorted. The full input is never shuffled.
    """
    rand = uniform(key, seed=seed)
    bucketed_df = df.withColumns(
        {"_draw": struct(rand.alias("number"), key), "_bucket": _bucket(df, rand)}
    )

    class_window = Window.partitionBy(label)
    size = F.sum("count").over(class_window)
    bucket_counts_df = bucketed_df.groupBy(label, "_bucket").count()
    cutoff_buckets_df = (
        bucket_counts_df.withColumns(
            {
                "quota": least(quota_fn(size), size),
                "_upto": F.sum("count").over(class_window.orderBy("_bucket")),
            }
        )
        .selectExpr("*", "greatest(quota, 1) - (_upto - count) AS _needed")
        .filter("_needed BETWEEN 1 AND count")
    )
    cutoffs_df = (
        join_null_safe(
            bucketed_df.select(label, "_bucket", "_draw"),
            broadcast_if_small(cutoff_buckets_df),
            [label, "_bucket"],
        )
        .withColumn("_place", row_number().over(class_window.orderBy("_draw")))
        .filter("_place = _needed")
        .select(label, "quota", col("_draw").alias("_cutoff"))
    )
    joined_df = join_null_safe(bucketed_df, broadcast_if_small(cutoffs_df), [label])
    return joined_df.selectExpr(
        "* EXCEPT (_draw, _bucket, _cutoff)",
        "quota > 0 AND _draw <= _cutoff AS is_chosen",
    )


def _fraction_to_count(size: Column, fraction: float) -> Column:
    return F.round(size * lit(str(fraction)).cast("decimal(9, 8)")).cast("bigint")


def with_stratified_holdout(
    df: DataFrame, label: str, key: str, test_fraction: float, seed: Seed = 0
) -> DataFrame:
    """Add `is_test` for exactly `class_test_size` rows per class: its size times `test_fraction`, rounded half up."""
    flagged_df = with_random_quota(
        df, label, key, lambda size: _fraction_to_count(size, test_fraction), seed
    )
    return flagged_df.withColumnsRenamed(
        {"quota": "class_test_size", "is_chosen": "is_test"}
    )


def with_stratified_folds(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: float,
    folds: int = 1,
    seed: Seed = 0,
) -> DataFrame:
    """Add `is_test` as in `with_stratified_holdout`, and a 0-based `fold` that is also stratified by class."""
    is_test = col("position") < _fraction_to_count(col("group_size"), test_fraction)
    split_cols = {"is_test": is_test, "fold": expr(f"int(position % {folds})")}
    return (
        with_random_position(df, [label], key, seed)
        .withColumns(split_cols)
        .drop("position", "group_size")
    )


def interleave_classes(df: DataFrame, label: str, key: str) -> DataFrame:
    """Interleave rows with labels 1 and 0, each class in `key` order, with any remaining rows last.

    Adds the 0-based `position` in that ordering and the total row count `list_size`.
    """
    ranked_df = with_position(df, [label], [key]).withColumn(
        "list_size", df.agg(count("*")).scalar()
    )
    offset_sql = f"least(position + int({quoted(label)} = 0), list_size - group_size)"
    return ranked_df.withColumn("position", expr(f"position + {offset_sql}")).drop(
        "group_size"
    )


def with_class_weight(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Add balanced class weights: every class has the same total weight, and the weights sum to the row count."""
    class_weight = avg("count").over(Window.partitionBy()) / col("count")
    weights_df = df.groupBy(label).count().select(label, class_weight.alias(weight))
    return join_null_safe(df, broadcast_if_small(weights_df), [label])


def undersample(df: DataFrame, label: str, key: str, seed: Seed = 0) -> DataFrame:
    """Randomly undersample every class to the size of the smallest."""
    min_size = df.groupBy(label).count().agg(F.min("count")).scalar()
    return (
        with_random_quota(df, label, key, lambda _: min_size, seed)
        .filter("is_chosen")
        .select(*df.columns)
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times with a 1-based `index_col`, distributing a row's copies across tasks."""
    chunk_size = f"greatest(1024, ceil(sqrt({count_col})))"
    chunks_df = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {chunk_size})) AS _first"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    index_sql = f"explode(sequence(_first, least(_first + {chunk_size} - 1, {count_col}))) AS {index_col}"
    return repartitioned_df.selectExpr("* EXCEPT (_first)", index_sql)


def with_copy_number(df: DataFrame) -> DataFrame:
    """Number duplicate rows with a 1-based `copy_no`, so that a table without a unique key can be sampled."""
    counts_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    duplicates_df = repeat_rows(
        counts_df.filter("_copies > 1"), "_copies", "copy_no"
    ).drop("_copies")
    return (
        counts_df.filter("_copies = 1")
        .withColumnRenamed("_copies", "copy_no")
        .union(duplicates_df)
    )


def draw_positions(quotas_df: DataFrame, seed: Seed = 0) -> DataFrame:
    """Sample with replacement, returning `n_draws` rows of `draw_no` and `position` per row of `quotas_df`.

    Positions are less than the row's `group_size`. All other columns are group keys and are preserved.
    """
    group_cols = [
        name for name in quotas_df.columns if name not in ("n_draws", "group_size")
    ]
    position = random_index(
        col("group_size"), *group_cols, "draw_no", seed=f"{seed}:draws"
    )
    draws_df = repeat_rows(quotas_df, "n_draws", "draw_no").select(
        *group_cols, "draw_no", position.alias("position")
    )
    # Force a sort-merge join: Spark estimates the size from the few quota rows and would broadcast the result.
    return draws_df.hint("merge")


def _class_deficits(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    sizes_df = df.groupBy(*by, label).agg(expr("count(*) AS group_size"))
    return sizes_df.withColumn(
        "n_draws", F.max("group_size").over(Window.partitionBy(*by)) - col("group_size")
    )


def resample(
    df: DataFrame, label: str, key: str, quotas_df: DataFrame, seed: Seed = 0
) -> DataFrame:
    """For each row of `quotas_df`, sample `n_draws` rows from its class with replacement.

    A row's copies get a 1-based `copy_no`. Additional columns in `quotas_df` identify separate samples.
    """
    sample_cols = [
        name
        for name in quotas_df.columns
        if name not in (label, "n_draws", "group_size")
    ]
    if "group_size" not in quotas_df.columns:
        quotas_df = join_null_safe(
            df.groupBy(label).agg(expr("count(*) AS group_size")), quotas_df, [label]
        )
    counts_df = (
        draw_positions(quotas_df, seed)
        .groupBy("position", label, *sample_cols)
        .agg(expr("count(*) AS _times"))
    )
    sampled_df = join_null_safe(
        with_random_position(df, [label], key, seed),
        counts_df.hint("merge"),
        ["position", label],
    )
    return repeat_rows(
        sampled_df.select(*sample_cols, *df.columns, "_times"), "_times", "copy_no"
    ).drop("_times")


def resample_counts(
    counts_df: DataFrame, label: str, quotas_df: DataFrame, seed: Seed = 0
) -> DataFrame:
    """Resample a frequency table as in `resample`, replacing each distinct row's `count` with its number of draws.

    Uses systematic sampling: draws are evenly spaced from a random start over each class's randomly ordered
    rows, so individual draws are never materialized.
    """
    sample_cols = [name for name in quotas_df.columns if name not in (label, "n_draws")]
    value_cols = [name for name in counts_df.columns if name != "count"]
    rand = uniform(*value_cols, seed=seed)
    cumulative_df = with_running_totals(
        counts_df,
        [label],
        [rand, *value_cols],
        {"_upto": "count"},
        _bucket(counts_df, rand),
    )

    def count_draws_up_to(position: Column) -> Column:
        return floor(
            position / col("_upto_total") * col("n_draws")
            + uniform(label, *sample_cols, seed=seed)
        )

    draw_count = count_draws_up_to(col("_upto")) - count_draws_up_to(
        col("_upto") - col("count")
    )
    joined_df = join_null_safe(cumulative_df, broadcast_if_small(quotas_df), [label])
    return joined_df.select(
        *sample_cols, *value_cols, draw_count.alias("count")
    ).filter("count > 0")


def oversample(df: DataFrame, label: str, key: str, seed: Seed = 0) -> DataFrame:
    """Randomly oversample every class to the size of the largest. Original rows have `copy_no` 0."""
    copies_df = resample(df, label, key, _class_deficits(df, label), seed)
    return df.withColumn("copy_no", lit(0).cast("bigint")).unionByName(copies_df)


def generate_smote_rows(
    df: DataFrame,
    label: str,
    key: str,
    features: str,
    by: Sequence[str] = (),
    k: int = 5,
    seed: Seed = 0,
) -> DataFrame:
    """Generate synthetic rows so every class matches the largest in its `by` group (SMOTE; Chawla et al., 2002).

    Each is interpolated a random fraction `gap` of the way from row `base_id` to `neighbor_id`, one of its `k`
    nearest neighbors in the same class. Single-row classes are skipped.
    """
    class_cols = [*by, label]
    points_df = df.select(
        *class_cols, col(key).alias("base_id"), col(features).alias("point")
    )
    quotas_df = broadcast_if_small(
        _class_deficits(points_df, label, by).filter("n_draws > 0 AND group_size > 1")
    )
    minority_df = join_null_safe(points_df, quotas_df.select(*class_cols), class_cols)
    permuted_df = checkpoint_rows(
        with_random_position(minority_df, class_cols, "base_id", seed).drop(
            "group_size"
        )
    )

    # Fetch `k + 1` neighbors, since a row usually matches itself. Each carries its feature vector for interpolation.
    candidates_df = permuted_df.drop("position").withColumn("towards", col("point"))
    join_key = struct("point", *class_cols).alias("spot")
    neighbors_df = checkpoint_rows(
        nearest_rows(
            permuted_df, candidates_df, "point", "base_id", k + 1, class_cols
        ).select(join_key, "neighbors")
    )
    base_df = join_null_safe(
        permuted_df, draw_positions(quotas_df, seed), ["position", *class_cols]
    ).select("*", join_key)
    exclude_self_sql = (
        f"slice(filter(neighbors, other -> other.base_id != base_id), 1, {k}) AS others"
    )
    sampled_df = join_lookup_with_salting(
        base_df, neighbors_df, "spot", "draw_no"
    ).selectExpr("*", exclude_self_sql)

    neighbor_idx = random_index(
        F.size("others"), *class_cols, "draw_no", seed=f"{seed}:neighbor"
    ).cast("int")
    gap = uniform(*class_cols, "draw_no", seed=f"{seed}:gap")
    interpolated = expr(
        "zip_with(point, neighbor.towards, (a, b) -> a + gap * (b - a))"
    ).alias(features)
    paired_df = sampled_df.withColumns(
        {"neighbor": get("others", neighbor_idx), "gap": gap}
    )
    return paired_df.select(
        *class_cols,
        "draw_no",
        "base_id",
        expr("neighbor.base_id AS neighbor_id"),
        "gap",
        interpolated,
    )
