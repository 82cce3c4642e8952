"""Matrix factorisation of `user_id`, `movie_id` and `rating` by alternating least squares (ALS).

Ratings are shuffled once, into blocks partitioned by user. In each iteration, a block solves for its users' factors and
emits only partial sums of each movie's normal equations, which Spark aggregates. If there are too many movies to
broadcast their factors, the equations for both sides are built with joins instead. MLlib is not used because it puts
all ratings of a movie in one task, which causes skew when half the users rated it, and supports only 32-bit ids.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, struct

from gristline.functions.arrays import from_matrix, map_matrix, to_matrix
from gristline.functions.draws import uniform
from gristline.ml.rating_blocks import (
    RatingBlock,
    RatingBlocks,
    IdIndex,
    partition_by_user,
)
from gristline.operators.matching import top_dot_products
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently, ensure_parallelism

ID_COLUMNS = ("user_id", "movie_id")
_FACTOR_SCHEMA = "id bigint, vector array<double>"

# Maps a block and a model index to the baseline prediction that the factors add to, and the model's training mask.
View = Callable[[RatingBlock, int], tuple[np.ndarray | float, np.ndarray | bool]]


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables, each holding the original `id` and its latent factor `vector`."""

    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        """Write both factor tables as Parquet."""
        run_concurrently(
            self.users.sparkSession,
            lambda: self.users.write.parquet(f"{path}/users"),
            lambda: self.movies.write.parquet(f"{path}/movies"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by `save`."""
        return cls(
            *(
                spark.read.schema(_FACTOR_SCHEMA).parquet(f"{path}/{side}")
                for side in ("users", "movies")
            )
        )

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add a `score` to user-movie pairs. Unknown ids are dropped, or get a null score if `how` is 'left'."""
        dot_product = "aggregate(zip_with(_taste, _traits, (a, b) -> a * b), 0D, (total, term) -> total + term)"
        # Join the user factors first, since that is the join that may shuffle the pairs.
        pairs = join_lookup_with_salting(
            pairs, self.users.toDF("user_id", "_taste"), "user_id", "movie_id", how
        )
        pairs = join_lookup_with_salting(
            pairs, self.movies.toDF("movie_id", "_traits"), "movie_id", "user_id", how
        )
        return pairs.selectExpr(
            *ID_COLUMNS,
            "* EXCEPT (user_id, movie_id, _taste, _traits)",
            f"{dot_product} AS score",
        )

    def movies_for_users(self, k: int, users: DataFrame | None = None) -> DataFrame:
        """Return the top `k` movies with `score` and `rank` for each `user_id` in `users` (default: all users)."""
        user_factors = _filter_factors(self.users, users, "user_id")
        return top_dot_products(user_factors, self.movies, k).toDF(
            "user_id", "movie_id", "score", "rank"
        )

    def users_for_movies(self, k: int, movies: DataFrame | None = None) -> DataFrame:
        """Return the top `k` users with `score` and `rank` for each `movie_id` in `movies` (default: all movies)."""
        movie_factors = _filter_factors(self.movies, movies, "movie_id")
        return top_dot_products(movie_factors, self.users, k).toDF(
            "movie_id", "user_id", "score", "rank"
        )


def _filter_factors(
    factors: DataFrame, ids_df: DataFrame | None, key: str
) -> DataFrame:
    if ids_df is None:
        return ensure_parallelism(factors, "id")
    return factors.join(ids_df.select(col(key).alias("id")), "id", "left_semi")


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. `sweeps` is the number of iterations, each solving for user and then movie factors."""

    penalty: float = 0.1
    factors: int = 10
    sweeps: int = 5
    implicit: bool = False
    seed: int = 0

    def fit(self, ratings: DataFrame | RatingBlocks) -> FactorModel:
        """Fit a model on stored or checkpointed ratings. Multiple fits can reuse the result of `partition_by_user`."""
        partitioned = (
            partition_by_user(ratings) if isinstance(ratings, DataFrame) else ratings
        )
        if isinstance(partitioned, DataFrame):
            return _fit_by_joins(self, partitioned)
        initial_factors = partitioned.catalog.select(
            lit(0).alias("model"), "slot", self.start("id")
        )
        sweep, movies = _fit_in_blocks(
            self, partitioned, initial_factors, 1, lambda block, model: (0.0, True)
        )
        return FactorModel(
            sweep.users(partitioned),
            checkpoint_rows(
                movies.join(partitioned.catalog, "slot").select("id", "vector")
            ),
        )

    def start(self, key: Column | str) -> Column:
        """Return a movie's initial factor `vector`: 1 for the first factor and random values for the rest."""
        noise = (
            uniform(key, seed=f"{self.seed}:{factor}") - 0.5
            for factor in range(1, self.factors)
        )
        return array(
            lit(1.0), *(sample / self.factors**0.5 for sample in noise)
        ).alias("vector")

    @property
    def pairs(self) -> list[tuple[int, int]]:
        """The upper-triangle indices of the normal equation matrix."""
        return list(itertools.combinations_with_replacement(range(self.factors), 2))


def _solve_normal_equations(
    sums: np.ndarray, implicit_gram: np.ndarray | float, rank: int
) -> np.ndarray:
    """Solve the normal equations in each row of `sums`, packed as penalty, right-hand side and upper triangle."""
    penalty, rhs, upper_triangle = np.split(sums, [1, rank + 1], axis=1)
    lhs = np.zeros((len(sums), rank, rank))
    rows, columns = np.triu_indices(rank)
    lhs[:, rows, columns] = lhs[:, columns, rows] = upper_triangle + implicit_gram
    return np.linalg.solve(lhs + penalty[..., None] * np.eye(rank), rhs[..., None])[
        ..., 0
    ]


def _solve_factor_column(settings: FactorSettings, fixed_factors: DataFrame) -> Column:
    """Return a `vector` column that solves the normal equations in `sums` with the other side's factors fixed."""
    # With implicit feedback, every unrated pair also contributes, as a low-confidence observation of 0.
    gram_exprs = (
        f"coalesce(sum(vector[{i}] * vector[{j}]), 0)" for i, j in settings.pairs
    )
    implicit_gram = (
        np.array(fixed_factors.selectExpr(*gram_exprs).first())
        if settings.implicit
        else 0.0
    )
    return map_matrix(
        "sums",
        lambda sums: _solve_normal_equations(sums, implicit_gram, settings.factors),
    ).alias("vector")


def _fit_by_joins(settings: FactorSettings, ratings: DataFrame) -> FactorModel:
    weight, target = ("rating", "1 + rating") if settings.implicit else ("1", "rating")
    sum_exprs = [
        f"{settings.penalty} * count(*)",
        *(f"sum(({target}) * vector[{i}])" for i in range(settings.factors)),
        *(f"sum({weight} * vector[{i}] * vector[{j}])" for i, j in settings.pairs),
    ]

    def solve_factors(key: str, join_key: str, fixed_factors: DataFrame) -> DataFrame:
        joined = join_lookup_with_salting(
            ratings.select(key, join_key, "rating"),
            fixed_factors.toDF(join_key, "vector"),
            join_key,
            key,
        )
        equations = joined.groupBy(col(key).alias("id")).agg(
            expr(f"array({', '.join(sum_exprs)}) AS sums")
        )
        return checkpoint_rows(
            equations.select("id", _solve_factor_column(settings, fixed_factors))
        )

    movies = checkpoint_rows(
        ratings.selectExpr("movie_id AS id")
        .distinct()
        .select("id", settings.start("id"))
    )
    for _ in range(settings.sweeps):
        users = solve_factors("user_id", "movie_id", movies)
        movies = solve_factors("movie_id", "user_id", users)
    return FactorModel(users, movies)


@dataclass(frozen=True, eq=False)
class _Sweep:
    """One ALS iteration for multiple models. `movies` is indexed by (model, slot, factor); missing vectors are NaN."""

    settings: FactorSettings
    movies: np.ndarray
    view: View

    def solve_users(self, block: RatingBlock) -> Iterator[tuple]:
        """Yield the block's user factors, baseline and training mask for each model."""
        rank = self.settings.factors
        flat_factors = np.nan_to_num(self.movies.reshape(-1, rank))
        implicit_gram = (
            (flat_factors.T @ flat_factors)[np.triu_indices(rank)]
            if self.settings.implicit
            else 0.0
        )
        for model, movies in enumerate(self.movies):
            baseline, train_mask = self.view(block, model)
            users = np.full((len(block.users.ids), rank), np.nan)
            for slots, sums in self._equations(
                block.users, block.movies, movies, block.rating - baseline, train_mask
            ):
                users[slots] = _solve_normal_equations(sums, implicit_gram, rank)
            yield users, baseline, train_mask

    def users(self, blocks: RatingBlocks) -> DataFrame:
        """Return each user's `id` and factor `vector`. The result is recomputed from the blocks on every read."""

        def compute_user_factors(block: RatingBlock) -> Iterator[pa.RecordBatch]:
            for users, _, _ in self.solve_users(block):
                solved_slots = np.flatnonzero(~np.isnan(users[:, 0]))
                yield pa.record_batch(
                    {
                        "id": block.users.ids.take(solved_slots),
                        "vector": from_matrix(users[solved_slots]),
                    }
                )

        return blocks.map(
            compute_user_factors, f"id {blocks.user_type}, vector array<double>"
        )

    def next_movies(self, blocks: RatingBlocks) -> DataFrame:
        """Solve for the factor `vector` of each `model` and movie `slot`, given this iteration's user factors."""

        def compute_partial_sums(block: RatingBlock) -> Iterator[pa.RecordBatch]:
            for model, (users, baseline, train_mask) in enumerate(
                self.solve_users(block)
            ):
                if batches := list(
                    self._equations(
                        block.movies,
                        block.users,
                        users,
                        block.rating - baseline,
                        train_mask,
                    )
                ):
                    slots, sums = map(np.concatenate, zip(*batches))
                    model_ids = np.full(len(slots), model)
                    yield pa.record_batch(
                        {"model": model_ids, "slot": slots, "sums": from_matrix(sums)}
                    )

        sum_exprs = ", ".join(
            f"sum(sums[{i}])"
            for i in range(1 + self.settings.factors + len(self.settings.pairs))
        )
        partial_sums = blocks.map(
            compute_partial_sums, "model bigint, slot bigint, sums array<double>"
        )
        equations = partial_sums.groupBy("model", "slot").agg(
            expr(f"array({sum_exprs}) AS sums")
        )
        return equations.select(
            "model", "slot", _solve_factor_column(self.settings, self.users(blocks))
        )

    def _equations(
        self,
        index: IdIndex,
        fixed_index: IdIndex,
        fixed_factors: np.ndarray,
        rating: np.ndarray,
        train_mask: np.ndarray | bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of slots from `index` with their normal equations, given the other side's `fixed_factors`."""
        valid_mask = fixed_index.ids.is_valid().to_numpy(
            zero_copy_only=False
        ) & ~np.isnan(fixed_factors[:, 0])
        implicit = self.settings.implicit
        triu = np.triu_indices(self.settings.factors)
        target = np.nan_to_num(1 + rating if implicit else rating)
        for slots, rows in index.groups(train_mask & valid_mask[fixed_index.slot]):
            factors = fixed_factors.take(fixed_index.slot[rows], axis=0)
            weighted = (
                factors * np.nan_to_num(rating[rows])[..., None]
                if implicit
                else factors
            )
            penalty = np.full(len(slots), self.settings.penalty * rows.shape[1])
            yield slots, np.column_stack(
                [
                    penalty,
                    (target[rows][:, None] @ factors)[:, 0],
                    (weighted.mT @ factors)[:, *triu],
                ]
            )


def _to_slot_array(movies: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """Collect `model`, `slot` and `vector` rows into a dense array, with NaN for missing rows."""
    table = movies.toArrow()
    vectors = np.full(shape, np.nan)
    if table.num_rows:
        vectors[table["model"].to_numpy(), table["slot"].to_numpy()] = to_matrix(
            table["vector"]
        )
    return vectors


def _fit_in_blocks(
    settings: FactorSettings,
    blocks: RatingBlocks,
    movies: DataFrame,
    n_models: int,
    view: View,
) -> tuple[_Sweep, DataFrame]:
    """Run ALS from the initial factors in `movies`. Return the last iteration and the resulting movie factors."""
    for _ in range(settings.sweeps):
        sweep = _Sweep(
            settings,
            _to_slot_array(movies, (n_models, blocks.n_movies, settings.factors)),
            view,
        )
        movies = sweep.next_movies(blocks)
    return sweep, movies


def _validate_in_blocks(
    blocks: RatingBlocks,
    baselines: DataFrame,
    n_folds: int,
    settings: FactorSettings,
    damping: float,
) -> DataFrame:
    """Predict held-out ratings by adding user biases and factor scores to the per-fold movie `baselines`.

    User biases and user factors stay local to each user's block.
    """
    by_fold = blocks.catalog.join(baselines, "id").selectExpr(
        "id", "slot", "posexplode(baselines) AS (model, value)"
    )
    shape = n_folds, blocks.n_movies
    movie_baselines = _to_slot_array(
        by_fold.selectExpr("model", "slot", "array(value) AS vector"), (*shape, 1)
    )[..., 0]

    def compute_baseline_and_mask(
        block: RatingBlock, model: int
    ) -> tuple[np.ndarray, np.ndarray]:
        user_slots = block.users.slot
        train_mask = block.fold != model
        baseline = movie_baselines[model][block.movies.slot]
        residual_sums = np.bincount(
            user_slots, np.nan_to_num(block.rating - baseline) * train_mask
        )
        return (
            baseline
            + (residual_sums / (np.bincount(user_slots, train_mask) + damping))[
                user_slots
            ],
            train_mask,
        )

    initial_factors = by_fold.select(
        "model", "slot", settings.start(struct("id", "model"))
    )
    sweep, fitted_factors = _fit_in_blocks(
        settings, blocks, initial_factors, n_folds, compute_baseline_and_mask
    )
    movies = _to_slot_array(fitted_factors, (*shape, settings.factors))

    def predict(block: RatingBlock) -> Iterator[pa.RecordBatch]:
        for model, (users, baseline, train_mask) in enumerate(sweep.solve_users(block)):
            test_idx = np.flatnonzero(~train_mask)
            score = np.einsum(
                "ij,ij->i",
                users[block.users.slot[test_idx]],
                movies[model][block.movies.slot[test_idx]],
            )
            results = (
                block.rating[test_idx],
                block.fold[test_idx].astype(np.int32),
                baseline[test_idx] + np.nan_to_num(score),
            )
            columns = [pa.array(values, from_pandas=True) for values in results]
            yield pa.record_batch(columns, ["rating", "fold", "prediction"])

    return blocks.map(predict, "rating double, fold int, prediction double")


def cross_validate_biased(
    ratings: DataFrame,
    n_folds: int,
    settings: FactorSettings = FactorSettings(penalty=0.15),
    damping: float = 5,
) -> DataFrame:
    """Return each `rating` with its zero-based `fold` and its out-of-fold `prediction`.

    The model sums the global mean, damped movie and user biases, and factors fitted to the residuals. Unknown
    ids contribute 0. Namespacing ids by fold turns the folds into disconnected blocks of one matrix,
    so a single factorisation fits them all.
    """

    def build_model_array(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(model=model) for model in range(n_folds))})"
        )

    def namespace_ids(model_col: str) -> list[str]:
        return [
            f"struct({key} AS id, {model_col} AS model) AS {key}" for key in ID_COLUMNS
        ]

    (means,) = ratings.agg(
        build_model_array("coalesce(avg(IF(fold = {model}, NULL, rating)), 0)")
    ).first()
    df = ratings.select(*ID_COLUMNS, "rating", "fold", lit(means).alias("baselines"))
    bias_template = f"sum(IF(fold = {{model}}, 0, rating - baselines[{{model}}])) / (count_if(fold != {{model}}) + {damping})"
    biases = build_model_array(bias_template).alias("biases")
    updated_baselines = build_model_array("baselines[{model}] + biases[{model}]")
    partitioned = partition_by_user(ratings.dropna(subset=ID_COLUMNS), "fold")
    if isinstance(partitioned, RatingBlocks):
        movie_biases = (
            df.groupBy(col("movie_id").alias("id"))
            .agg(biases)
            .withColumn("baselines", lit(means))
        )
        return _validate_in_blocks(
            partitioned,
            checkpoint_rows(movie_biases.withColumn("baselines", updated_baselines)),
            n_folds,
            settings,
            damping,
        )

    for key, other_key in (reversed(ID_COLUMNS), ID_COLUMNS):
        df = join_lookup_with_salting(
            df, checkpoint_rows(df.groupBy(key).agg(biases)), key, other_key
        )
        df = df.withColumn("baselines", updated_baselines).drop("biases")

    df = checkpoint_rows(df)
    train_df = df.selectExpr(
        "*", f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS model"
    )
    residuals = train_df.selectExpr(
        *namespace_ids("model"), "rating - baselines[model] AS rating"
    )
    model = _fit_by_joins(settings, residuals)
    test_df = df.selectExpr(
        *namespace_ids("fold"), "rating", "fold", "baselines[fold] AS baseline"
    )
    return model.predict(test_df, "left").selectExpr(
        "rating", "fold", "baseline + coalesce(score, 0) AS prediction"
    )
