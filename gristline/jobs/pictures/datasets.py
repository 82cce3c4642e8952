"""Build labeled manifests, tensors and training batches from a directory tree of images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from gristline.functions.arrays import level_index, one_hot
from gristline.functions.draws import uniform
from gristline.operators.images import is_readable, to_tensor
from gristline.operators.ordering import number_rows
from gristline.operators.sampling import interleave_classes
from gristline.plans.bounds import distinct_levels
from gristline.plans.parallel import ensure_parallelism
from gristline.sources.folders import read_image_folders
from gristline.sources.tables import detect_format, load_table, read_table, table_path

GARMENT_PATH_PATTERN = r"\Agarments/([^/]+)/[^/]*\.png\z"
GARMENT_SIDE = 28
GARMENT_PIXELS = GARMENT_SIDE**2
SURFACE_SUFFIX = ".jpg"
TENSOR_SIDE = 16
BATCH_SIZE = 100


def read_images(spark: SparkSession, images: str, suffix: str = "") -> DataFrame:
    """Read a Parquet table of decoded images, or the files ending in `suffix` from a directory tree."""
    if detect_format(spark, images) == "parquet":
        return read_table(spark, images, "image_files")
    return read_image_folders(spark, images, suffix)


def select_garment_images(images_df: DataFrame) -> DataFrame:
    """Select `path`, `label` and `pixels` for the grayscale garment images that have the expected shape."""
    has_valid_shape = f"height = {GARMENT_SIDE} AND width = {GARMENT_SIDE} AND channels = 1 AND size(pixels) = {GARMENT_PIXELS}"
    garments = images_df.filter(
        col("path").startswith("garments/") & col("path").rlike(GARMENT_PATH_PATTERN)
    ).filter(has_valid_shape)
    return garments.select(
        "path", regexp_extract("path", GARMENT_PATH_PATTERN, 1).alias("label"), "pixels"
    )


def load_garments(spark: SparkSession, tables: str) -> DataFrame:
    """Load the garment images from a directory of raw tables."""
    return ensure_parallelism(
        select_garment_images(load_table(spark, tables, "image_files")), "path"
    )


def select_surface_images(images_df: DataFrame) -> DataFrame:
    """Select the surface images and add `label`: 1 for cracked, 0 for uncracked."""
    label_expr = "CASE WHEN path LIKE 'surfaces/positive/%' THEN 1 WHEN path LIKE 'surfaces/negative/%' THEN 0 END AS label"
    return (
        images_df.filter(f"path LIKE 'surfaces/%{SURFACE_SUFFIX}'")
        .selectExpr("*", label_expr)
        .dropna(subset=["label"])
    )


def with_interleaved_split(files: DataFrame) -> DataFrame:
    """Add each file's `position` in class-interleaved order, and flag the last 25% as `is_test`."""
    interleaved = interleave_classes(files, "label", "path")
    return interleaved.selectExpr(
        "* EXCEPT (list_size)", "position >= list_size * 3 div 4 AS is_test"
    )


def list_surface_pictures(spark: SparkSession, images: str) -> DataFrame:
    """List the surface images in a table or directory tree, interleaved by class, with a 75/25 train/validation split."""
    files = select_surface_images(read_images(spark, images, SURFACE_SUFFIX)).select(
        "path", "label", is_readable().alias("is_readable")
    )
    split_expr = "IF(is_test, 'validation', 'train') AS split"
    return with_interleaved_split(files).selectExpr(
        "path", "label", "position", split_expr, "is_readable"
    )


def image_manifest_split(spark: SparkSession, tables: str) -> DataFrame:
    """Build a train/validation manifest of the surface images, labeled by directory and interleaved by class."""
    return list_surface_pictures(spark, table_path(tables, "image_files"))


def image_tensor_prepare(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every readable grayscale or RGB image to a normalized 16x16 tensor."""
    readable = (
        load_table(spark, tables, "image_files")
        .filter("channels IN (1, 3)")
        .filter(is_readable())
    )
    return readable.select(
        "path", "channels", to_tensor(TENSOR_SIDE, TENSOR_SIDE).alias("tensor")
    )


def image_training_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the garment images to shuffled batches of 100, with one-hot labels."""
    files = select_garment_images(load_table(spark, tables, "image_files")).select(
        "path", "label", uniform("path", seed=0).alias("draw")
    )
    shuffled = number_rows(files, ["draw", "path"]).rows
    classes = distinct_levels(shuffled, "label")
    return shuffled.select(
        "path",
        level_index("label", classes).alias("class_index"),
        one_hot("label", classes).alias("one_hot"),
        "position",
        expr(f"position div {BATCH_SIZE} AS batch"),
    )
