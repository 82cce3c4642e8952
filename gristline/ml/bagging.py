"""Bagging for any learner: each ensemble member is a task with its own bootstrap sample and feature subset."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gristline.functions.literals import array_literal
from gristline.operators.sampling import draw_positions, with_random_position
from gristline.plans.bounds import literal_table


@dataclass(frozen=True, eq=False)
class Bags:
    """Feature subsets, with one row of `masks` per ensemble member. Features outside a member's subset are set to 0."""

    masks: np.ndarray

    @classmethod
    def draw(
        cls,
        n_members: int,
        n_features: int,
        rng: np.random.Generator,
        feature_fraction: float = 0.5,
    ) -> "Bags":
        """Sample a random `feature_fraction` of the `n_features` features for each member."""
        return cls(
            rng.random((n_members, n_features)).argsort(axis=1)
            < max(1, int(n_features * feature_fraction))
        )

    @property
    def features_per_member(self) -> int:
        return int(self.masks[0].sum())

    def training_rows(
        self, df: DataFrame, key: str, row_fraction: float = 0.5
    ) -> DataFrame:
        """Sample `row_fraction` of the rows with replacement for each `task`, numbering the draws in `draw_no`."""
        n_rows = df.count()
        sample_sizes = [
            (task, n_rows, min(n_rows, max(1, int(n_rows * row_fraction))))
            for task in range(len(self.masks))
        ]
        draws = draw_positions(
            literal_table(
                df.sparkSession,
                sample_sizes,
                "task int, group_size bigint, n_draws bigint",
            )
        )
        shuffled = with_random_position(df, [], key, seed="bags").drop("group_size")
        return self._masked(draws.join(shuffled, "position").drop("position"))

    def views(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every `task` and apply that member's feature mask."""
        return self._masked(
            df.selectExpr("*", f"explode(sequence(0, {len(self.masks) - 1})) AS task")
        )

    def _masked(self, df: DataFrame) -> DataFrame:
        masks_sql = ", ".join(
            array_literal(mask.astype(int), "boolean") for mask in self.masks
        )
        masked_features_sql = f"zip_with(features, array({masks_sql})[task], (value, shown) -> IF(shown, value, 0D))"
        return df.withColumn("features", expr(masked_features_sql))
