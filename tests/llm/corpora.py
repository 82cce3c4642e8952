"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

# Column names the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "row",
    "document",
    "key",
    "words",
    "score",
    "node",
    "ids",
    "start",
    "spans",
    "cell",
    "a.b",
)


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


LONG_TEXT = "\n".join(" ".join(prose(-line, 100)) for line in range(1000, 1400))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "twice the very same row"),
    (9004, "twice the very same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "a row without an id"),
    (9006, "Ünï̈cödé İstanbul ΟΔΟΣ 漢字 🙂 it's\r\n\n  <|endoftext|> 3.14\x00"),
    (9007, LONG_TEXT),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Return `df` in three partitions, with extra columns to check that operators handle name collisions."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CLASHING_NAMES)
    ).repartition(3)


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows and add the `CLASHING_NAMES` columns."""
    return with_clashing_columns(table("doc_id bigint, text string", rows))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, using a null-safe sort key."""
    return sorted(map(tuple, rows), key=repr)
