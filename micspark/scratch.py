"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are materialized there as Parquet. They survive executor loss and give the
optimizer accurate size statistics, so downstream joins can broadcast them safely.
"""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from micspark import filesystem


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="micspark-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/micspark/{name}_{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, name: str) -> str:
    """Create a folder at a path from ``make_unique_path``. It is deleted when the application exits."""
    folder = make_unique_path(spark, name)
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(
    df: DataFrame, name: str, parquet_options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Files persist until ``delete_materialized`` or application exit."""
    spark = df.sparkSession
    folder = create_temp_folder(spark, name)
    df.write.mode("append").options(**(parquet_options or {})).parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    materialized_df._scratch_folder = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        filesystem.remove_temporary_folder(df.sparkSession, df._scratch_folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed writes before the next large shuffle.

    Spark deletes shuffle files when their plans are garbage collected, which may otherwise take half an hour. It
    retains a reference to the latest query's plan, so an empty query is run first to replace it.
    """
    spark.range(0).collect()
    spark._jvm.System.gc()
