"""Classical ML models for the garment images: PCA, random forests and kernel SVMs."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, transform, unwrap_udt

from gristline.functions.arrays import argmax, level_index, level_name, map_matrix
from gristline.jobs.pictures.datasets import GARMENT_PIXELS, load_garments
from gristline.ml.estimators import (
    class_label,
    feature_vector,
    forest_classifier,
    with_prediction,
)
from gristline.ml.examples import ExampleShards, to_examples
from gristline.ml.linear import GaussianKernel
from gristline.ml.moments import PrincipalComponents, moments
from gristline.ml.svm import PairwiseSvm, fit_pairwise_svm
from gristline.operators.charts import pairwise_histogram
from gristline.operators.cleaning import training_rows
from gristline.operators.sampling import (
    with_class_weight,
    with_copy_number,
    with_holdout,
)
from gristline.plans.bounds import distinct_levels, literal_table
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import run_concurrently
from gristline.sources.sparse_text import read_sparse_text, write_sparse_text

COMPONENTS = 25
MAP_BINS = 20
KERNEL = GaussianKernel(gamma=0.01, waves=64)
MAX_CATEGORIES = 4


def garment_variance_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cumulative explained variance ratio for each number of principal components."""
    stats = moments(load_garments(spark, tables), "pixels", GARMENT_PIXELS)
    curve = enumerate(PrincipalComponents.of(stats).cumulative_shares(), 1)
    rows = [
        (n_components, stats.count, variance_ratio)
        for n_components, variance_ratio in curve
    ]
    return literal_table(
        spark, rows, "n_components int, n_images bigint, cumulative_share double"
    )


def garment_component_map(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 20x20 histogram of images per class over the first two principal components."""
    images_df = load_garments(spark, tables)
    projection = PrincipalComponents.of(
        moments(images_df, "pixels", GARMENT_PIXELS)
    ).project("pixels", 2)
    projected = checkpoint_rows(
        images_df.select(
            "label", projection[0].alias("pc1"), projection[1].alias("pc2")
        )
    )
    histogram = pairwise_histogram(projected, ["pc1", "pc2"], ["label"], bins=MAP_BINS)
    return histogram.selectExpr("label", "bin_a AS pc1_bin", "bin_b AS pc2_bin", "n")


def garment_component_classifiers(
    spark: SparkSession, tables: str, forest_depth: int = 8
) -> DataFrame:
    """Predict each image's class from 25 principal components with both a random forest and a kernel SVM."""
    images_df = with_holdout(load_garments(spark, tables), "path", 1 / 7)
    pca = PrincipalComponents.of(
        moments(images_df.filter("NOT is_test"), "pixels", GARMENT_PIXELS)
    )
    scores = transform(pca.project("pixels", COMPONENTS), lambda score: score / 255)
    projected = checkpoint_rows(
        images_df.select(
            "path", col("label").alias("garment"), "is_test", scores.alias("scores")
        )
    )

    train_df = with_class_weight(training_rows(projected), "garment")
    classes = distinct_levels(train_df, "garment")
    features = feature_vector("scores", COMPONENTS)
    class_index = level_index("garment", classes)

    def fit_kernel_svm() -> PairwiseSvm:
        with ExampleShards(
            checkpoint_rows(to_examples(train_df, "scores", class_index)), min_rows=1000
        ) as shards:
            return fit_pairwise_svm(shards, classes, design=KERNEL)[0]

    labeled = train_df.select(
        features, class_label(class_index, len(classes)), "weight"
    )
    svm, forest = run_concurrently(
        spark,
        fit_kernel_svm,
        lambda: forest_classifier(50, forest_depth, weightCol="weight").fit(labeled),
    )
    return with_prediction(forest, projected.select("*", features)).select(
        "path",
        col("garment").alias("label"),
        "is_test",
        level_name("prediction", classes).alias("forest_prediction"),
        level_name(argmax(map_matrix("scores", svm.probabilities)), classes).alias(
            "kernel_prediction"
        ),
    )


def classify_sparse_lines(
    spark: SparkSession, lines: str, width: int, forest_depth: int = 7
) -> DataFrame:
    """Train a random forest on labeled sparse text with a 70/30 train/test split, and return evaluation counts per label."""
    keyed = with_copy_number(
        read_sparse_text(spark, lines, width).toDF("number", "raw")
    )
    examples = checkpoint_rows(with_holdout(keyed, keyed.columns, 0.3))
    train_df = training_rows(examples)
    label_indexer, feature_indexer = run_concurrently(
        spark,
        lambda: StringIndexer(inputCol="number", outputCol="label").fit(examples),
        lambda: VectorIndexer(
            inputCol="raw", outputCol="features", maxCategories=MAX_CATEGORIES
        ).fit(examples),
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_number", labels=label_indexer.labels
    )
    pipeline = Pipeline(
        stages=[
            label_indexer,
            feature_indexer,
            forest_classifier(10, forest_depth),
            label_converter,
        ]
    )
    return (
        pipeline.fit(train_df)
        .transform(examples)
        .groupBy("number")
        .agg(
            expr("count(*) AS n_rows"),
            F.sum(size(unwrap_udt("raw")["indices"])).alias("n_entries"),
            expr("count_if(is_test) AS n_test"),
            expr(
                "count_if(is_test AND double(predicted_number) = number) AS n_correct"
            ),
        )
    )


def sparse_vector_forest(
    spark: SparkSession, tables: str, forest_depth: int = 7
) -> DataFrame:
    """Export the garment images as sparse text, then train a random forest on the export and evaluate it per class."""
    images_df = load_garments(spark, tables)
    export_dir = new_work_dir(spark, "sparse-garments")
    classes = distinct_levels(images_df, "label")
    write_sparse_text(
        images_df.withColumn("number", level_index("label", classes)),
        "number",
        "pixels",
        export_dir,
    )
    counts = classify_sparse_lines(spark, export_dir, GARMENT_PIXELS, forest_depth)
    return counts.select(
        level_name("number", classes).alias("label"), *counts.columns[1:]
    )
