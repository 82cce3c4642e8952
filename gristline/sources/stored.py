"""Output tables that support overwrite, append and upsert, backed by plain Parquet or CSV files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from gristline.operators.ordering import first_per_key
from gristline.plans.bounds import literal_table
from gristline.sources.commits import Batch, CommitFolder
from gristline.sources.delimited import READ_OPTIONS, write_csv

# An upsert table is compacted after this many commits to bound the cost of reading it.
MAX_PARTS = 16


@dataclass(frozen=True)
class StoredTable(CommitFolder):
    """A table with a declared schema. It reads as empty until the first commit."""

    schema: str
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the committed rows."""
        paths = [commit.path for commit in self.current()]
        if not paths:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.file_format == "csv":
            return reader.options(**READ_OPTIONS).csv(paths, multiLine=True)
        return reader.parquet(*paths)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `rows`."""
        self.commit(self._writer(rows), is_full=True, batch=batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows`. The write is idempotent if `batch` is given."""
        self.commit(self._writer(rows), is_full=False, batch=batch)

    def append_unseen(
        self, rows: DataFrame, keys: Sequence[str], overwrite: bool = False
    ) -> None:
        """Create the table, or append only the rows with new keys. Existing rows are unchanged unless `overwrite` is set."""
        if overwrite or not self.current():
            self.replace(rows)
        else:
            self.append(rows.join(self.read().select(*keys), list(keys), "left_anti"))

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it from `build` if nothing has been committed yet."""
        if not self.current():
            self.replace(build())
        return self.read()

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        output_df = rows.select(*self.columns)
        return (
            (lambda path: write_csv(output_df, path))
            if self.file_format == "csv"
            else output_df.write.parquet
        )


class UpsertTable:
    """A keyed merge-on-read table for streaming upserts. Between compactions, a batch writes only its changed rows."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self._versions = StoredTable(spark, root, f"{schema}, batch_id bigint")
        self._keys = keys

    def read(self) -> DataFrame:
        """Read the latest record for each key."""
        return self._newest(self._versions.read()).drop("batch_id")

    def upsert(self, rows: DataFrame, batch: Batch) -> None:
        """Insert or replace `rows` by key. Replaying a batch is a no-op."""
        updates_df = rows.withColumn("batch_id", lit(batch.number).cast("bigint"))
        if len(self._versions.current()) < MAX_PARTS:
            self._versions.append(updates_df, batch)
        else:
            self._versions.replace(
                self._newest(self._versions.read().unionByName(updates_df)), batch
            )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self._keys, [desc("batch_id")])
