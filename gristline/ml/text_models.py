"""TF-IDF vectorisation of a `terms` column, using either the most frequent terms or the full vocabulary."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode_outer,
    expr,
    posexplode_outer,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from gristline.functions.arrays import level_name
from gristline.operators.ordering import number_rows
from gristline.operators.text import (
    VocabularyLimits,
    fit_vocabulary,
    smooth_idf,
    term_statistics,
)
from gristline.plans.bounds import TooManyRowsError, collect_bounded
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import new_work_dir

# MLlib's optimisers hold a few dozen model-sized vectors on one machine.
MAX_MODEL_WIDTH = 50_000_000


class Vocabulary(NamedTuple):
    """Terms and their inverse document frequencies, ordered by feature index."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(cls, documents: DataFrame, limits: VocabularyLimits) -> "Vocabulary":
        """Build a vocabulary of the most frequent terms that satisfy `limits`."""
        ranked_terms = collect_bounded(
            fit_vocabulary(documents, limits), "terms", limits.max_terms
        )
        ranked_terms.sort(key=lambda row: row.rank)
        return cls(
            [row.term for row in ranked_terms], [row.idf for row in ranked_terms]
        )

    def only(self, terms: Sequence[str]) -> "Vocabulary":
        """Return a vocabulary restricted to `terms`, keeping their IDF weights."""
        idf_by_term = dict(zip(self.terms, self.idf))
        return Vocabulary(list(terms), [idf_by_term[term] for term in terms])

    def counter(self) -> CountVectorizerModel:
        """Build the stage that adds the `counts` vector column."""
        return CountVectorizerModel.from_vocabulary(
            self.terms, inputCol="terms", outputCol="counts"
        )

    def weighting(self) -> PipelineModel:
        """Build a pipeline that adds `features`, an L2-normalised TF-IDF vector. The pipeline can be saved."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="counts", outputCol="weighted"
        )
        return PipelineModel(
            [
                self.counter(),
                idf_scaler,
                Normalizer(inputCol="weighted", outputCol="features"),
            ]
        )

    def long_form(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row per document and `term`, with `term_count` and `weight` computed without a shuffle."""
        if not self.terms:
            return documents.limit(0).selectExpr(
                key, "'' AS term", "0L AS term_count", "0D AS weight"
            )
        counts = unwrap_udt("counts")
        weights = unwrap_udt("features")
        vectors = (
            self.weighting()
            .transform(documents)
            .select(key, counts.alias("counts"), weights.alias("weights"))
        )
        entries = vectors.select(
            "*", posexplode_outer("counts.indices").alias("place", "slot")
        ).filter("slot >= 0")
        value_exprs = (
            "bigint(counts.values[place]) AS term_count",
            "weights.values[place] AS weight",
        )
        return entries.select(
            key, level_name("slot", self.terms).alias("term"), *map(expr, value_exprs)
        )


class TermTable(NamedTuple):
    """Every training `term` with its `slot` and `idf`. It grows with the corpus, so it stays on the executors."""

    rows: DataFrame
    width: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TermTable":
        """Build a table of all terms in the training documents, indexed in code point order."""
        term_idfs = term_statistics(train_df).select(
            "term", smooth_idf("df", train_df.count()).alias("idf")
        )
        indexed_terms, n_terms = number_rows(term_idfs, ["term"], "slot")
        if n_terms > MAX_MODEL_WIDTH:
            raise TooManyRowsError(
                f"A linear model takes at most {MAX_MODEL_WIDTH:,} terms, not {n_terms:,}."
            )
        return cls(indexed_terms, max(n_terms, 1))

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Replace `terms` with L2-normalised TF-IDF `features` and materialise the result as Parquet.

        The remaining columns must include a unique key. Out-of-vocabulary terms are ignored.
        """
        metadata = documents.drop("terms")
        occurrences = documents.select(
            *metadata.columns, explode_outer("terms").alias("term")
        )
        joined = join_lookup_with_salting(
            occurrences, self.rows, "term", struct(*metadata.columns), "left"
        ).drop("term")
        weights = (
            joined.repartition(*metadata.columns)
            .groupBy(*metadata.columns, "slot")
            .agg(expr("sum(idf) AS weight"))
        )
        document_entries = weights.groupBy(*metadata.columns).agg(
            expr(
                "sort_array(collect_list(struct(int(slot) AS slot, weight)) FILTER (WHERE slot >= 0)) AS entries"
            ),
            expr("sqrt(sum(weight * weight)) AS length"),
        )
        # VectorUDT is stored as this struct. A Parquet round trip is the only way to get sparse vectors without Python.
        values_expr = "transform(entries.weight, weight -> weight / length)"
        vector_expr = f"struct(0Y AS type, {self.width} AS size, entries.slot AS indices, {values_expr} AS values) AS features"
        spark = documents.sparkSession
        work_dir = new_work_dir(spark, "term-vectors")
        document_entries.select(*metadata.columns, expr(vector_expr)).write.parquet(
            work_dir
        )
        return spark.read.schema(
            StructType([*metadata.schema]).add("features", VectorUDT())
        ).parquet(work_dir)
