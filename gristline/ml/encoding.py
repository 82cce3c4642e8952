"""Imputation, scaling and one-hot encoding, fitted on training data and applied unchanged to any dataset."""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, when

from gristline.functions.arrays import one_hot
from gristline.functions.dates import THURSDAY
from gristline.functions.literals import literal, quoted
from gristline.operators.cleaning import deduplicate_column_names
from gristline.operators.quantiles import distribution, quantile
from gristline.plans.bounds import MAX_LEVELS, collect_bounded
from gristline.plans.parallel import run_concurrently

MISSING_LEVEL = "missing"


@dataclass(frozen=True)
class InputSpec:
    """A model's input columns and their encoding options.

    Numeric nulls are imputed with the training 'mean' or exact 'median', according to `fill`. Categorical nulls
    become the level 'missing'. Each column in `dates` yields two features: the weekday (Monday = 0) and a weekend
    flag (Friday to Sunday). `drop_first` drops the indicator for the first level of each categorical column.
    `standardise` divides numeric features by their standard deviation, with `ddof` delta degrees of freedom, after
    subtracting the mean if `centre` is set. `scale_indicators` applies the same scaling to indicators.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    fill: str = "mean"
    drop_first: bool = False
    standardise: bool = True
    centre: bool = True
    ddof: int = 0
    scale_indicators: bool = False

    def __post_init__(self):
        if self.fill not in ("mean", "median"):
            raise ValueError(
                f"Gaps are filled with the 'mean' or the 'median', not {self.fill!r}."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical + self.dates

    @property
    def numbers(self) -> dict[str, str]:
        """The SQL expression for each numeric feature, keyed by name, before imputation and scaling."""
        expressions = {column: f"double({quoted(column)})" for column in self.numeric}
        for column in self.dates:
            expressions[f"{column}_weekday"] = f"double(weekday({quoted(column)}))"
            expressions[f"{column}_is_weekend"] = (
                f"double(weekday({quoted(column)}) > {THURSDAY})"
            )
        return expressions


def _level_sql(column: str) -> str:
    return f"coalesce(string({quoted(column)}), '{MISSING_LEVEL}')"


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. Levels are sorted by code point, and unseen categories encode as all zeros."""

    inputs: InputSpec
    fills: Mapping[str, float | None]
    means: Mapping[str, float | None]
    scales: Mapping[str, float]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def unfitted(cls, inputs: InputSpec) -> "Encoding":
        """Return the fallback for an empty training set: standardised features become 0, and there are no levels."""
        null_stats = dict.fromkeys(inputs.numbers)
        return cls(
            inputs,
            null_stats,
            null_stats,
            dict.fromkeys(null_stats, 1.0),
            dict.fromkeys(inputs.categorical, ()),
        )

    @property
    def raw(self) -> dict[str, str]:
        """The SQL expression for each feature, keyed by name, before imputation and scaling."""
        pairs = (
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        )
        return self.inputs.numbers | {
            f"{c}={level}": f"double({_level_sql(c)} = {literal(level)})"
            for c, level in pairs
        }

    @property
    def names(self) -> list[str]:
        """The feature names in order: numeric features, then `column=level` for each level."""
        return list(self.raw)

    def number(self, name: str) -> Column:
        """Return a numeric feature, imputed and optionally standardised."""
        return expr(self._expression(name, self.inputs.numbers[name]))

    def flags(self, column: str) -> Column:
        """Return the one-hot indicators for a categorical column."""
        return one_hot(expr(_level_sql(column)), self.levels[column])

    def columns(self) -> list[Column]:
        """Return one column per feature, aliased to the feature name."""
        return [
            expr(sql).alias(name)
            for sql, name in zip(
                self._expressions(), deduplicate_column_names(self.names)
            )
        ]

    def features(self) -> Column:
        """All features as one `array<double>`."""
        return expr(f"array({', '.join(self._expressions())})")

    def as_stage(self, output_col: str = "features") -> PipelineModel:
        """Return the encoding as built-in MLlib stages that add a vector column, so it can be saved with a model."""
        feature_cols = [f"_{output_col}_{index}" for index in range(len(self.names))]
        select_list = ", ".join(
            f"{sql} AS {alias}" for sql, alias in zip(self._expressions(), feature_cols)
        )
        encoder = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        return PipelineModel(
            [encoder, VectorAssembler(inputCols=feature_cols, outputCol=output_col)]
        )

    def on_matrix(self, names: Sequence[str]) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that encodes a shard's matrix of the `raw` features `names`, with nulls given as NaN."""
        indices = [names.index(name) for name in self.names]
        fill_values, offsets, scales = (
            np.array([self._constants(name) for name in self.names], float)
            .reshape(-1, 3)
            .T
        )

        def encode(x: np.ndarray) -> np.ndarray:
            encoded = x[:, indices].astype(float, copy=False)
            for column, fill_value in zip(encoded.T, fill_values):
                column[np.flatnonzero(np.isnan(column))] = fill_value
            encoded -= offsets
            encoded /= scales
            return (
                encoded
                if np.isfinite(encoded).all()
                else np.nan_to_num(encoded, copy=False)
            )

        return encode

    def _constants(self, name: str) -> tuple[float | None, float | None, float]:
        """Return a feature's fill value, centring offset and scale."""
        if not self.inputs.standardise or name not in self.scales:
            return self.fills.get(name), 0.0, 1.0
        return (
            self.fills.get(name),
            self.means[name] if self.inputs.centre else 0.0,
            self.scales[name],
        )

    def _expression(self, name: str, raw_sql: str) -> str:
        fill_value, offset, scale = map(literal, self._constants(name))
        return (
            f"coalesce((coalesce({raw_sql}, {fill_value}) - {offset}) / {scale}, 0D)"
            if name in self.scales
            else raw_sql
        )

    def _expressions(self) -> list[str]:
        return [self._expression(name, raw_sql) for name, raw_sql in self.raw.items()]


def _summarize_numeric(x: str, weight_col: str | None) -> Column:
    """Aggregate the non-null weight (`known`), `mean` and sum of squared deviations (`squares`, 0 if constant)."""
    w = weight_col or "1"
    non_null_weight = f"sum(IF({x} IS NULL, 0, {w}))"
    mean = f"try_divide(sum({w} * {x}), {non_null_weight})"
    sum_squares = (
        f"sum({w} * {x} * {x}) - sum({w} * {x}) * {mean}"
        if weight_col
        else f"var_pop({x}) * count({x})"
    )
    return expr(
        f"struct({non_null_weight} AS known, {mean} AS mean, IF(min({x}) < max({x}), {sum_squares}, 0D) AS squares)"
    )


def _build_encoding(
    inputs: InputSpec,
    n_rows: float,
    numeric_stats: Sequence[Row],
    medians: Mapping,
    counts: Mapping,
) -> Encoding:
    """Build one task's encoding from its aggregates. `medians` and level `counts` are keyed by input position."""

    def compute_stddev(sum_squares: float) -> float:
        return (
            math.sqrt(sum_squares / (n_rows - inputs.ddof))
            if sum_squares > 0 and n_rows > inputs.ddof
            else 1.0
        )

    fill_values = {}
    means = {}
    scales = {}
    levels = {}
    for position, (name, (non_null_weight, mean, sum_squares)) in enumerate(
        zip(inputs.numbers, numeric_stats)
    ):
        fill_values[name], means[name], scales[name] = (
            medians.get(position, mean),
            mean,
            1.0,
        )
        if sum_squares > 0:
            delta = fill_values[name] - mean
            null_rate = 1 - non_null_weight / n_rows
            means[name], scales[name] = mean + null_rate * delta, compute_stddev(
                sum_squares + non_null_weight * null_rate * delta**2
            )
    for position, column in enumerate(inputs.categorical):
        level_counts = dict(sorted(counts[position].items())[inputs.drop_first :])
        levels[column] = list(level_counts)
        if inputs.scale_indicators:
            means |= {
                f"{column}={level}": count / n_rows
                for level, count in level_counts.items()
            }
            scales |= {
                f"{column}={level}": compute_stddev(count * (1 - count / n_rows))
                for level, count in level_counts.items()
            }
    return Encoding(inputs, fill_values, means, scales, levels)


def fit_encodings(
    train_df: DataFrame, inputs: InputSpec, weight_col: str | None = None
) -> dict[int, Encoding]:
    """Fit one encoding per `task` in the training data. `weight_col` names a column of frequency weights."""
    total_weight = expr(f"sum({weight_col or 1})")

    def unpivot(expressions: Sequence[str]) -> DataFrame:
        return train_df.selectExpr(
            "task",
            f"{weight_col or 1} AS weight",
            f"posexplode(array({', '.join(expressions)}))",
        )

    def collect_numeric_stats() -> list[Row]:
        summaries = (
            _summarize_numeric(sql, weight_col) for sql in inputs.numbers.values()
        )
        return collect_bounded(
            train_df.groupBy("task").agg(total_weight, *summaries), "tasks"
        )

    def collect_medians() -> list[Row]:
        if inputs.fill != "median" or not inputs.numbers:
            return []
        distribution_df = distribution(
            unpivot(list(inputs.numbers.values())), "col", ["task", "pos"], "weight"
        )
        return collect_bounded(
            distribution_df.groupBy("task", "pos").agg(quantile(0.5)),
            "medians",
            10 * MAX_LEVELS,
        )

    def collect_level_counts() -> list[Row]:
        if not inputs.categorical:
            return []
        counts_df = (
            unpivot(list(map(_level_sql, inputs.categorical)))
            .groupBy("task", "pos", "col")
            .sum("weight")
        )
        return collect_bounded(
            counts_df, "levels of categorical inputs", 10 * MAX_LEVELS
        )

    stats_rows, median_rows, level_rows = run_concurrently(
        train_df.sparkSession,
        collect_numeric_stats,
        collect_medians,
        collect_level_counts,
    )
    medians = defaultdict(dict)
    counts = defaultdict(lambda: defaultdict(dict))
    for task, position, median in median_rows:
        medians[task][position] = median
    for task, position, level, count in level_rows:
        counts[task][position][level] = count
    return {
        task: _build_encoding(inputs, n_rows, stats, medians[task], counts[task])
        for task, n_rows, *stats in stats_rows
    }


def fit_encoding(train_df: DataFrame, inputs: InputSpec) -> Encoding:
    """Fit an encoding on a single training set."""
    return fit_encodings(train_df.withColumn("task", lit(0)), inputs).get(
        0, Encoding.unfitted(inputs)
    )


def polynomial_terms(columns: Sequence[str], degree: int = 2) -> dict[str, Column]:
    """Return all polynomial terms up to `degree`, lowest degree first, keyed by names like `a` and `a*b`."""
    products = (
        itertools.combinations_with_replacement(columns, power)
        for power in range(1, degree + 1)
    )
    return {
        "*".join(factors): expr(
            " * ".join(f"double({quoted(name)})" for name in factors)
        )
        for factors in itertools.chain.from_iterable(products)
    }


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale each column to [0, 1] using its range in `df`. Constant columns map to 0.5."""
    bounds = df.selectExpr(
        *(f"array(min({quoted(name)}), max({quoted(name)}))" for name in columns)
    ).first()
    return [
        (
            when(col(name).isNotNull(), 0.5)
            if low == high
            else (col(name) - low) / (high - low)
        )
        for name, (low, high) in zip(columns, bounds)
    ]
