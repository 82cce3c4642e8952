"""Pseudorandom numbers hashed from a seed and a row key, so they are deterministic across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from gristline.functions.literals import ColumnOrName, as_column

Seed = int | str


def uniform(*key: ColumnOrName, seed: Seed) -> Column:
    """Return a uniform value in [0, 1) per key. Different seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(2**53)


def portable_uniform(key: ColumnOrName, seed: Seed) -> Column:
    """Return a value in [0, 1) from the MD5 of `seed:key`. Slower than `uniform`, but reproducible in any SQL engine."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def random_index(size: Column | int, *key: ColumnOrName, seed: Seed) -> Column:
    """Return a pseudorandom integer in [0, `size`) per key."""
    return pmod(xxhash64(lit(seed), *key), lit(size))
