"""Tree model explainability: per-leaf decision rules and feature importances."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from gristline.functions.literals import literal
from gristline.ml.encoding import Encoding
from gristline.plans.bounds import collect_bounded, literal_table
from gristline.plans.lineage import new_work_dir

MAX_NODES = 1_000_000


@dataclass(frozen=True)
class TreeRules:
    """A tree's splits as SQL predicates on the imputed inputs, using the original units and category names."""

    nodes: Mapping[int, Row]
    encoding: Encoding

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tree: DecisionTreeClassificationModel,
        encoding: Encoding,
    ) -> "TreeRules":
        """Read nodes from the saved model, as MLlib's Python API does not expose them. Inputs must be unscaled."""
        model_dir = new_work_dir(spark, "tree")
        tree.save(model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
            "id",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0) AS cut",
        )
        return cls(
            {
                node.id: node
                for node in collect_bounded(nodes_df, "tree nodes", MAX_NODES)
            },
            encoding,
        )

    def leaf_rules(self) -> list[str]:
        """Return one predicate per leaf, ordered left to right to match MLlib's leaf indices."""
        return [" AND ".join(path.values()) or "true" for path in self._paths(0, {})]

    def _paths(
        self, node_id: int, conditions: dict[tuple, str]
    ) -> Iterator[dict[tuple, str]]:
        """Yield each leaf's conditions. A deeper bound on the same side of a feature replaces the earlier, looser one."""
        node = self.nodes[node_id]
        if node.leftChild < 0:
            yield conditions
            return
        name = self.encoding.names[node.featureIndex]
        if node.featureIndex < len(self.encoding.inputs.numbers):
            predicates = f"{name} <= {node.cut!r}", f"{name} > {node.cut!r}"
        else:
            column, _, level = name.partition("=")
            predicates = f"{column} <> {literal(level)}", f"{column} = {literal(level)}"
        for branch, child_id in enumerate((node.leftChild, node.rightChild)):
            yield from self._paths(
                child_id, conditions | {(name, branch): predicates[branch]}
            )


def feature_importance(
    spark: SparkSession, model: Model, names: Sequence[str], top_n: int = 25
) -> DataFrame:
    """Return the `top_n` features by mean decrease in impurity, scaled to a maximum of 100, with their `rank`."""
    importances = np.maximum(model.featureImportances.toArray(), 0)
    scaled = (
        100 * (importances / importances.max()) if importances.any() else importances
    )
    ranked = sorted(
        zip(names, scaled.tolist()), key=lambda entry: (-entry[1], entry[0])
    )[:top_n]
    rows = [
        (name, importance, rank) for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return literal_table(spark, rows, "feature string, importance double, rank int")
