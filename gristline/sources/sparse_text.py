"""Labelled sparse vectors in LIBSVM format: a numeric label, then `index:value` for each non-zero entry."""

from pyspark.sql import DataFrame, SparkSession

_LIBSVM_LINE_SQL = """
    concat_ws(' ', string(label), transform(entries, (v, i) -> IF(v != 0, concat(i + 1, ':', v), NULL)))
"""


def write_sparse_text(
    df: DataFrame, label_col: str, features_col: str, path: str
) -> None:
    """Write each row's numeric label and feature array in LIBSVM format, with 1-based indices."""
    df.select(label_col, features_col).toDF("label", "entries").selectExpr(
        _LIBSVM_LINE_SQL
    ).write.text(path)


def read_sparse_text(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read `label` and a sparse `features` vector. Specifying `num_features` avoids an extra pass over the files."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
