"""Build the churn table, with one row per customer, from customer records, invoices and the play log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gristline.functions.dates import age_in_year, parse_birth_date
from gristline.functions.strings import full_name, recode
from gristline.operators.cleaning import key_counts, require_unique
from gristline.operators.ordering import first_per_key, number_rows
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import run_concurrently
from gristline.reporting import report
from gristline.sources.stored import StoredTable
from gristline.sources.tables import load_table, locate_table, read_table, table_path

AS_OF_YEAR = 2020
CHURN_SCHEMA = """
    customer_id bigint, country_name string, age int, customer_name string, is_subscriber int,
    subscriber_type string, num_streams bigint
"""
BATCHED_SCHEMA = """
    customer_id bigint, country_name string, subscriber_type string, is_subscriber int, num_streams bigint,
    batch int
"""


class Accounts(NamedTuple):
    """The raw customer records and their invoices."""

    subscribers: DataFrame
    invoices: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, customers: str) -> "Accounts":
        """Read `subscribers` and `invoices` from a JDBC URL or a directory of Parquet or CSV tables."""
        return cls(
            *(
                read_table(spark, locate_table(spark, customers, name), name)
                for name in cls._fields
            )
        )

    def profiles(self, as_of_year: int = AS_OF_YEAR) -> DataFrame:
        """Return each invoiced customer's first non-null plan and the country, age and name from their first record."""
        demographics = first_per_key(
            self.subscribers, ["customer_id"], ["row_id"]
        ).select(
            "customer_id",
            "country_name",
            age_in_year(parse_birth_date("dob", as_of_year), as_of_year).alias("age"),
            full_name("first_name", "last_name").alias("customer_name"),
        )
        valid_invoices = self.invoices.dropna(subset=["customer_id", "invoice_item"])
        plans = first_per_key(valid_invoices, ["customer_id"], ["invoice_id"])
        return demographics.join(
            plans.selectExpr("customer_id", "invoice_item AS subscriber_type"),
            "customer_id",
        )


def aggregate_play_status(events: DataFrame) -> DataFrame:
    """Return each customer's latest event date, subscription status as of that event, and play and event counts.

    A single aggregation with no window also works on streams, and it tolerates skew: partial aggregation
    reduces each customer to one row per partition before the shuffle.
    """
    # Null dates sort lowest, and the bitwise NOT of event_no breaks date ties in favour of the earliest event.
    latest_event_expr = "max(struct(stream_date, ~event_no AS precedence, subscription_stopped)) AS newest"
    customer_stats = events.groupBy("customer_id").agg(
        expr(latest_event_expr),
        expr("count(stream_id) AS num_streams"),
        expr("count(*) AS n_events"),
    )
    return customer_stats.select(
        "customer_id",
        col("newest.stream_date").alias("last_date"),
        recode("newest.subscription_stopped", {1: 0}, default=1).alias("is_subscriber"),
        "num_streams",
        "n_events",
    )


def build_churn_table(profiles: DataFrame, status: DataFrame) -> DataFrame:
    """Inner join profiles with play status, keeping customers with at least one play."""
    return profiles.join(status.filter("num_streams > 0"), "customer_id")


def load_churn_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build the churn table from a directory of raw tables."""
    return build_churn_table(
        Accounts.read(spark, tables).profiles(),
        aggregate_play_status(load_table(spark, tables, "stream_events")),
    )


def _compute_ingest_counts(accounts: Accounts, status: DataFrame) -> DataFrame:
    customer_counts = key_counts(accounts.subscribers, ["customer_id"]).selectExpr(
        "stack(2, 'customer records read', n_rows, 'repeated customers removed', n_repeated) AS (measure, n)"
    )
    invoice_counts = accounts.invoices.selectExpr("'invoices read'", "count(*)")
    event_counts = status.selectExpr(
        "sum(n_events) AS n", "sum(n_events - num_streams) AS n_blank"
    ).selectExpr("stack(2, 'events read', n, 'events without stream_id', n_blank)")
    return customer_counts.union(invoice_counts).union(event_counts)


def ingest_churn_table(
    spark: SparkSession,
    customers: str,
    events: str,
    target: str,
    overwrite: bool = False,
) -> DataFrame:
    """Build the churn table and append only new customers to a CSV target, so reruns are idempotent.

    `customers` is a JDBC URL or a directory containing `subscribers` and `invoices`. `events` is the path to the
    play log's CSV or Parquet files. Returns the table that was built.
    """
    accounts = Accounts.read(spark, customers)
    status = checkpoint_rows(
        aggregate_play_status(read_table(spark, events, "stream_events"))
    )
    target_table = StoredTable(spark, target, CHURN_SCHEMA, "csv")
    churn_df, _ = run_concurrently(
        spark,
        lambda: checkpoint_rows(
            build_churn_table(accounts.profiles(), status).select(*target_table.columns)
        ),
        lambda: report("Churn sources", _compute_ingest_counts(accounts, status)),
    )
    require_unique(churn_df, ["customer_id"])
    target_table.append_unseen(churn_df, ["customer_id"], overwrite)
    return churn_df


def churn_table_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingest job to build, validate and write the churn table, and return the table."""
    return ingest_churn_table(
        spark, tables, table_path(tables, "stream_events"), new_work_dir(spark, "churn")
    )


def load_event_batch(
    spark: SparkSession,
    customers: str,
    events: str,
    target: str,
    batch: int,
    overwrite: bool = False,
) -> DataFrame:
    """Process one batch of the play log in isolation, append new customers to the target, and return the target."""
    status = aggregate_play_status(read_table(spark, events, "stream_events"))
    batch_df = build_churn_table(
        Accounts.read(spark, customers).profiles(), status
    ).withColumn("batch", lit(batch))
    target_table = StoredTable(spark, target, BATCHED_SCHEMA)
    target_table.append_unseen(batch_df, ["customer_id"], overwrite)
    return target_table.read()


def split_log_in_half(events: DataFrame, output_dir: str) -> list[str]:
    """Split the log in half by `event_no`, write each half as Parquet, and return the two paths."""
    numbered, n_rows = number_rows(events, ["event_no"])
    is_first_half = col("position") < round(n_rows / 2)
    paths = [f"{output_dir}/{half}.parquet" for half in ("early", "late")]
    run_concurrently(
        events.sparkSession,
        lambda: numbered.filter(is_first_half).drop("position").write.parquet(paths[0]),
        lambda: numbered.filter(~is_first_half)
        .drop("position")
        .write.parquet(paths[1]),
    )
    return paths


def churn_target_append(spark: SparkSession, tables: str) -> DataFrame:
    """Load the log in two batches and flag whether each target row matches a full load.

    Mismatches show the limitation of an append-only target: later batches never update existing customers.
    """
    work_dir = new_work_dir(spark, "churn-batches")
    events = load_table(spark, tables, "stream_events")
    early_path, late_path = split_log_in_half(events, work_dir)
    load_event_batch(spark, tables, early_path, f"{work_dir}/target", batch=1)
    target_df = load_event_batch(
        spark, tables, late_path, f"{work_dir}/target", batch=2
    )
    full_load = aggregate_play_status(events).selectExpr(
        "customer_id", "struct(is_subscriber, num_streams) AS whole"
    )
    match_expr = "struct(is_subscriber, num_streams) = whole AS matches_whole"
    return target_df.join(full_load, "customer_id").selectExpr(
        "* EXCEPT (whole)", match_expr
    )
