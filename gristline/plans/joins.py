"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gristline.functions.literals import ColumnOrName
from gristline.plans.bounds import broadcast_if_small, is_broadcastable
from gristline.plans.parallel import get_shuffle_partitions

ROWS_PER_SALT = 1000


def join_lookup_with_salting(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a stored or checkpointed lookup table with few rows per key, spreading hot keys across tasks.

    A small lookup table is broadcast. Otherwise hot keys are salted with the hash of `salt_by`, which should vary
    within a key, and only the lookup rows for those keys are replicated. `how` must be inner or any left join type.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    salts_agg = expr(
        f"least(ceil(count(*) / {ROWS_PER_SALT}), {get_shuffle_partitions(df.sparkSession)}) AS _salts"
    )
    hot_keys_df = broadcast_if_small(
        df.groupBy(*keys).agg(salts_agg).filter("_salts > 1")
    )
    num_salts = expr("coalesce(_salts, 1)")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(df, pmod(xxhash64(salt_by), num_salts))
        .join(salted_lookup_df, [*keys, "_salt"], how)
        .drop("_salt")
    )
