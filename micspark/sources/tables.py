"""Parquet tables that are updated by full overwrite.

Writes go to subfolders named by the library, so a folder supplied by the caller is never
cleared.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from micspark import filesystem
from micspark.session import run_concurrently


class RowCountMismatch(RuntimeError):
    """Raised when a table's row count differs from the expected count."""


class TableVersion(NamedTuple):
    """A published version of a table."""

    version: int
    rows: int
    folder: str


@dataclass(frozen=True)
class Table:
    """A table that stays readable while it is replaced.

    Writes alternate between two folders, ``blue`` and ``green``. A new version is written to the inactive
    folder and published with a marker file once its row count is verified. An interrupted job therefore
    leaves the current version intact, and a new version can be derived from the current one. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def edition(self) -> TableVersion | None:
        """Return the latest published version, or None if there is none."""
        versions = []
        for marker in filesystem.glob(
            self.spark, self.path, "{blue,green}/.published_*"
        ):
            folder, name = marker.rsplit("/", 1)
            version, row_count = name.split("_")[-2:]
            versions.append(TableVersion(int(version), int(row_count), folder))
        return max(versions, default=None)

    def exists(self) -> bool:
        """Return True if the table has a published version, even an empty one."""
        return self.edition() is not None

    def row_count(self) -> int:
        """Return the published row count without scanning the data, or 0 if the table was never published."""
        current = self.edition()
        return current.rows if current else 0

    def read(self) -> DataFrame:
        """Read the current version. Raises ``FileNotFoundError`` if the table was never published."""
        current = self.edition()
        if current is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(current.folder)

    def read_or_empty(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table was never published."""
        current = self.edition()
        return (
            self._scan(current.folder)
            if current
            else create_empty_df(self.spark, self.schema)
        )

    def replace(
        self,
        df: DataFrame,
        expected_rows: int | None = None,
        version: int | None = None,
    ) -> int:
        """Replace the table's contents with ``df`` and return the verified row count.

        The stored row count must equal ``expected_rows``, which defaults to the count observed during the write.
        ``version`` lets a stream commit its progress together with the data; it must increase with every call.
        """
        current = self.edition()
        next_version = current.version + 1 if current else 0
        if version is not None and version < next_version:
            raise ValueError(f"{self.path} is already past version {version}")
        inactive_slot = (
            "green" if current and current.folder.endswith("blue") else "blue"
        )
        folder = f"{self.path}/{inactive_slot}"

        write_metrics = Observation()
        _overwrite(
            df.to(self.schema).observe(write_metrics, count("*").alias("rows")),
            folder,
            self.partition_by,
        )
        expected_count = (
            write_metrics.get["rows"] if expected_rows is None else expected_rows
        )
        actual_count = self._scan(folder).count()
        if actual_count != expected_count:
            raise RowCountMismatch(
                f"{folder} holds {actual_count} rows instead of {expected_count}; not published"
            )
        filesystem.touch(
            self.spark, f"{folder}/.published_{version or next_version}_{actual_count}"
        )
        return actual_count

    def _scan(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .selectExpr(*self.schema.names)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return spark.range(0).to(schema).limit(0)


def write_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the unversioned Parquet dataset ``folder/name`` and return a DataFrame backed by it."""
    _overwrite(df, f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write multiple named DataFrames concurrently with ``write_dataset``."""
    write_tasks = {
        name: partial(write_dataset, df, folder, name) for name, df in datasets.items()
    }
    return run_concurrently(spark, write_tasks)


def _overwrite(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    # Set static mode explicitly so that a session using dynamic overwrite cannot leave stale partitions.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
