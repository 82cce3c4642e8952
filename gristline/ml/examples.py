"""The table that the learners share, and passes over it.

An examples table has the columns `task` (which training set the row belongs to), `features` (equally long
within a task), `label` and `weight`. Equal rows are merged into one with their summed weight beforehand, which
shrinks large inputs and keeps a heap of copies from landing in one partition.
"""

import functools
import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, xxhash64

from gristline.functions.arrays import from_matrix, map_matrix, to_matrix
from gristline.functions.draws import uniform
from gristline.functions.literals import ColumnOrName, as_column, literal
from gristline.plans.bounds import collect_bounded
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import (
    get_parallelism,
    pack_partitions,
    tree_reduce,
    unpack_partitions,
)

Sums = dict[Hashable, np.ndarray]
# The features, labels and weights of one task.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

MAX_NUMBERS_PER_SHARD = 4_000_000
MIN_ROWS_PER_SHARD = 500
KEYS_PER_TASK = 8
LARGE_SUMS_BYTES = 1 << 20


class Scorer(Protocol):
    """A model that gives each row a number: a predicted value, or above 0.5 for class 1."""

    def score(self, x: np.ndarray) -> np.ndarray: ...


class TaskSize(NamedTuple):
    """What a learner needs to know about a task before it starts."""

    rows: int
    width: int
    weight: float
    mean_label: float


class SharedExamples(NamedTuple):
    """Rows that are stored once and serve many tasks, with `features`, `label` and one of `weights` for each task.

    `view(task, features)` gives the features as that task sees them. A row of weight 0 takes no part in a task.
    """

    rows: DataFrame
    view: Callable[[int, np.ndarray], np.ndarray]

    def by_task(self) -> DataFrame:
        """The examples table that the rows stand for, made on the fly."""
        return self.repeated().withColumn("features", map_tasks(self.view))

    def repeated(self) -> DataFrame:
        """The same with the features as they are stored."""
        exploded = self.rows.selectExpr(
            "* EXCEPT (weights)", "posexplode_outer(weights) AS (task, weight)"
        )
        return exploded.filter("weight > 0")


def merge_equal_rows(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """The different combinations of `columns`, each with the `weight` of its rows, which is 1 if absent."""
    weight = F.sum("weight") if "weight" in rows.columns else F.count("*")
    return rows.groupBy(*columns).agg(weight.cast("double").alias("weight"))


def to_examples(
    rows: DataFrame,
    features: ColumnOrName,
    label: ColumnOrName | None = None,
    task: ColumnOrName | None = None,
) -> DataFrame:
    """An examples table with merged rows. Without `label` or `task`, that column is 0."""
    task, label = (
        lit(0) if column is None else as_column(column) for column in (task, label)
    )
    return merge_equal_rows(
        rows,
        task.cast("int").alias("task"),
        as_column(features).alias("features"),
        label.cast("double").alias("label"),
    )


def compute_task_sizes(examples: DataFrame) -> dict[int, TaskSize]:
    """The size of every task that has rows."""
    measures = (
        "count(*)",
        "max(size(features))",
        "sum(weight)",
        "sum(weight * label) / sum(weight)",
    )
    sizes = collect_bounded(examples.groupBy("task").agg(*map(expr, measures)), "tasks")
    return {task: TaskSize(*size) for task, *size in sorted(sizes)}


def _to_task_blocks(table: pa.Table, dtype: type = np.float64) -> dict[int, Block]:
    blocks = {}
    for task in pc.unique(table["task"]).to_pylist():
        rows = table.filter(pc.equal(table["task"], task))
        columns = (
            to_matrix(rows["features"]),
            rows["label"].to_numpy(),
            rows["weight"].to_numpy(),
        )
        blocks[task] = tuple(column.astype(dtype) for column in columns)
    return blocks


def _get_hash_columns() -> list[Column]:
    """What an example is hashed by. The features' last bits are left out, as they vary with the order of sums."""
    return [col("features").cast("array<float>"), col("label")]


def sample_by_task(
    examples: DataFrame, sizes: Mapping[int, TaskSize], size: int = 1000
) -> dict[int, Block]:
    """A weighted sample of at most about 2 * `size` rows per task, to choose starting points.

    A row's chance follows its weight, but is never below that in an even sample, so light rows are seen too.
    """
    per_task = (
        f"{task}, array({literal(size / s.weight)}, {literal(size / s.rows)})"
        for task, s in sizes.items()
    )
    rates = (
        f"CAST(map({', '.join(per_task)}) AS map<int, array<double>>)[task] AS rates"
    )
    sample = (
        examples.selectExpr("*", rates)
        .withColumn("draw", uniform(*_get_hash_columns(), seed="sample"))
        .selectExpr("*", "least(1, greatest(weight * rates[0], rates[1])) AS chance")
        .filter("draw < chance")
        .selectExpr("task", "features", "label", "weight / chance AS weight", "draw")
    )
    return _to_task_blocks(sample.toArrow().sort_by("draw"))


def _to_shared_matrices(table: pa.Table) -> Block:
    return (
        to_matrix(table["features"]),
        table["label"].to_numpy(),
        np.asfortranarray(to_matrix(table["weights"])),
    )


def _apply_task_views(view: Callable, shard: Block) -> dict[int, Block]:
    x, label, weights = shard
    members = {
        task: np.flatnonzero(column != 0)
        for task, column in enumerate(weights.T)
        if column.any()
    }
    return {
        task: (
            view(task, x.take(rows, axis=0)),
            label.take(rows),
            weights[:, task].take(rows),
        )
        for task, rows in members.items()
    }


def choose_shard_count(rows: DataFrame, numbers: int, worthwhile: float) -> int:
    """Enough shards to bound each one's memory, and more for idle cores as far as that is `worthwhile`."""
    return max(
        1,
        math.ceil(numbers / MAX_NUMBERS_PER_SHARD),
        min(get_parallelism(rows.sparkSession), math.ceil(worthwhile)),
    )


def repartition_into_shards(
    rows: DataFrame,
    count: int,
    key: Sequence[ColumnOrName],
    pack: Callable[[pa.Table], Any],
) -> RDD:
    """Deal rows at random into `count` partitions, and store what `pack` makes of each in a checkpoint."""
    dealt = (
        rows.withColumn("_deal", xxhash64(*key))
        .repartition(count, "_deal")
        .sortWithinPartitions("_deal")
    )
    return unpack_partitions(
        checkpoint_rows(
            pack_partitions(
                dealt.drop("_deal"),
                lambda batches: pack(pa.Table.from_batches(batches)),
            )
        )
    )


class Shards:
    """Partitions that are packed as NumPy arrays, for many cheap passes. They are cached within a `with` block.

    A pass sees each shard through `opened`, whose result is never stored.
    """

    def __init__(self, packed: RDD, opened: Callable[[Any], Any] = lambda shard: shard):
        self._packed, self._opened = packed, opened
        self._is_large: dict[Callable, bool] = {}

    def __enter__(self) -> Self:
        self._packed.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def map(self, change: Callable[[Any], Any]) -> "Shards":
        """Shards that are derived from these, and derived anew if an executor is lost."""
        return Shards(self._packed.map(self._opened).map(change))

    def total(
        self, statistic: Callable[[Any], dict], add: Callable = operator.add
    ) -> dict:
        """One pass: what `statistic` returns for each shard, added up key by key.

        Once a function's sums have proved large, the executors add them up completely and only the total is fetched.
        """

        def merge(left: dict, right: dict) -> dict:
            return (
                left
                | right
                | {
                    key: add(left[key], right[key])
                    for key in left.keys() & right.keys()
                }
            )

        function = getattr(statistic, "func", statistic)
        summaries = self._packed.map(self._opened).map(statistic)
        sums = tree_reduce(summaries, merge, self._is_large.get(function, False)) or {}
        self._is_large[function] = len(pickle.dumps(sums)) > LARGE_SUMS_BYTES
        return sums

    def regrouped(
        self,
        deal: Callable[[Any], Iterable[tuple]],
        work: Callable[[Any, list], Any],
        keys: int,
    ) -> dict:
        """One shuffle: `deal` cuts each shard into keyed parts, and `work` gets each of the `keys` with its parts."""
        tasks = max(
            1,
            math.ceil(keys / KEYS_PER_TASK),
            min(keys, self._packed.context.defaultParallelism),
        )
        grouped = self._packed.map(self._opened).flatMap(deal).groupByKey(tasks)
        return grouped.map(
            lambda group: (group[0], work(group[0], list(group[1])))
        ).collectAsMap()


class ExampleShards(Shards):
    """Shards of examples. A statistic sees a shard as a `Block` for each task."""

    def __init__(
        self,
        examples: DataFrame | SharedExamples,
        dtype: type = np.float64,
        min_rows: int = MIN_ROWS_PER_SHARD,
    ):
        is_shared = isinstance(examples, SharedExamples)
        self.examples = (examples.by_task() if is_shared else examples).select(
            "task", "features", "label", "weight"
        )
        self.sizes = compute_task_sizes(self.examples)
        numbers = sum(size.rows * (size.width + 2) for size in self.sizes.values())
        largest = max((size.rows for size in self.sizes.values()), default=0)
        count = choose_shard_count(self.examples, numbers, largest / min_rows)
        if is_shared:
            packed = repartition_into_shards(
                examples.rows, count, _get_hash_columns(), _to_shared_matrices
            )
            super().__init__(
                packed, functools.partial(_apply_task_views, examples.view)
            )
        else:
            pack = functools.partial(_to_task_blocks, dtype=dtype)
            super().__init__(
                repartition_into_shards(
                    self.examples, count, ["task", *_get_hash_columns()], pack
                )
            )

    def sample(self, size: int = 1000) -> dict[int, Block]:
        """See `sample_by_task`."""
        return sample_by_task(self.examples, self.sizes, size)


def map_tasks(function: Callable[[int, np.ndarray], np.ndarray]) -> Column:
    """For a table with `task` and `features`: the row of `function(task, feature matrix)` for each row."""

    @arrow_udf("array<double>")
    def mapped(tasks: pa.Array, features: pa.Array) -> pa.Array:
        order = np.argsort(tasks.to_numpy(), kind="stable")
        present, starts = np.unique(tasks.to_numpy()[order], return_index=True)
        results = [
            from_matrix(
                np.asarray(
                    function(int(task), to_matrix(features.take(rows))), dtype=float
                )
            )
            for task, rows in zip(present, np.split(order, starts[1:]))
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return mapped("task", "features")


def model_score(model: Scorer, features: ColumnOrName) -> Column:
    """One model's score for each row."""
    return map_matrix(features, lambda x: model.score(x)[:, None])[0]


def score_all_models(
    models: Mapping[int, Sequence[Scorer]], view: Callable | None = None
) -> Column:
    """The scores of all models of the row's task, as an array. For `view`, see `SharedExamples`."""

    def scores(task: int, stored: np.ndarray) -> np.ndarray:
        x = np.ascontiguousarray(view(task, stored)) if view else stored
        return np.reshape(
            [model.score(x) for model in models.get(task, ())], (-1, len(x))
        ).T

    return map_tasks(scores)


def score_by_setting(
    examples: DataFrame | SharedExamples, models: Mapping[int, Sequence[Scorer]]
) -> DataFrame:
    """One row per example and model of its task, with the model's position as `setting` and its `score`.

    Shared examples are viewed and scored in one step, since each Python step of a task has a process of its own.
    """
    rows, view = (
        (examples.repeated(), examples.view)
        if isinstance(examples, SharedExamples)
        else (examples, None)
    )
    return rows.select(
        "*", posexplode(score_all_models(models, view)).alias("setting", "score")
    ).drop("features")
