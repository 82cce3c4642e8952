"""Pre-ingestion data quality checks for the churn source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gristline.operators.cleaning import missing_columns, with_duplicate_flag
from gristline.operators.profiling import profile_columns
from gristline.operators.relational import union_all
from gristline.sources.tables import load_table

SOURCES = ("subscribers", "invoices", "stream_events")
DESCRIPTIVE_COLUMNS = (
    "last_name",
    "first_name",
    "dob",
    "city",
    "state",
    "country_name",
    "gender",
)


def ingest_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the data type, missing values and duplicate values of each column in the three churn source tables."""
    return union_all(
        profile_columns(load_table(spark, tables, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in SOURCES
    )


def subscriber_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Find subscriber records that are duplicated, incomplete, or would be dropped for having no plan or no streams."""

    def flag_customers_with(table: str, column: str, flag_col: str) -> DataFrame:
        non_null_df = load_table(spark, tables, table).dropna(subset=[column])
        return (
            non_null_df.select("customer_id").distinct().withColumn(flag_col, lit(True))
        )

    subscribers = load_table(spark, tables, "subscribers").select(
        "row_id",
        "customer_id",
        missing_columns(DESCRIPTIVE_COLUMNS).alias("missing_columns"),
    )
    return (
        with_duplicate_flag(subscribers, ["customer_id"], "row_id")
        .join(
            flag_customers_with("invoices", "invoice_item", "has_plan"),
            "customer_id",
            "left",
        )
        .join(
            flag_customers_with("stream_events", "stream_id", "has_streams"),
            "customer_id",
            "left",
        )
        .fillna(False, ["has_plan", "has_streams"])
        .filter(
            "is_duplicate OR missing_columns != '' OR NOT has_plan OR NOT has_streams"
        )
        .select(
            "row_id",
            "customer_id",
            "is_duplicate",
            "missing_columns",
            "has_plan",
            "has_streams",
        )
    )
