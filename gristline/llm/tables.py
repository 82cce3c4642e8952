"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from gristline.plans.parallel import ensure_parallelism
from gristline.sources.tables import table_path

ROW_KEYS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name`. Text tables with few files are repartitioned to use all cores."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return ensure_parallelism(df, ROW_KEYS[name]) if name in ROW_KEYS else df
