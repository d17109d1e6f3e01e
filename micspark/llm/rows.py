"""Assign unique row numbers as surrogate join keys, so results can be joined back even with null or duplicate ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from micspark.operators.skew import join_skewed
from micspark.scratch import materialize

# Parquet options for intermediate results that are about as large as the corpus.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class NumberedTable:
    """A table with columns ``row`` (unique bigint), ``id``, ``value`` and ``original`` (the input row as a struct)."""

    table: DataFrame
    rows_are_ids: bool

    def ids(self, alias: str) -> DataFrame:
        """Select ``row`` and the id column, renamed to ``alias``."""
        return self.table.select("row", col("id").alias(alias))

    def texts(self) -> DataFrame:
        """Select ``row, text``, encoding the value as UTF-8 bytes and treating null as empty."""
        return self.table.select("row", encode_utf8("value").alias("text"))

    def with_id(self, df: DataFrame, row_column: str, alias: str) -> DataFrame:
        """Look up the id of the row referenced by ``row_column`` (many-to-one) and add it as ``alias``."""
        if self.rows_are_ids:
            return df.withColumn(
                alias, col(row_column).cast(self.table.schema["id"].dataType)
            )
        return join_skewed(
            materialize(df, "references"),
            self.ids(alias).toDF(row_column, alias),
            [row_column],
            "left",
        )


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def number_rows(df: DataFrame, id_column: str, value_column: str) -> NumberedTable:
    """Assign row numbers in id order, with nulls last and ties broken by a hash of the value.

    Unique integer ids are reused as row numbers; checking this costs one scan of the id column. Otherwise the table
    is sorted and materialized once, so that row numbers are stable across task retries.
    """
    table = df.select(
        col(id_column).alias("id"),
        col(value_column).alias("value"),
        struct("*").alias("original"),
    )
    if isinstance(table.schema["id"].dataType, IntegralType):
        num_rows, num_distinct_ids = table.agg(count("*"), count_distinct("id")).first()
        if num_rows == num_distinct_ids:
            return NumberedTable(table.withColumn("row", col("id").cast("long")), True)
    tie_breakers = {"value_hash": xxhash64("value"), "part": spark_partition_id()}
    ordered = (
        table.withColumns(tie_breakers)
        .orderBy(asc_nulls_last("id"), *tie_breakers)
        .drop(*tie_breakers)
    )
    return NumberedTable(
        materialize(
            ordered.withColumn("row", monotonically_increasing_id()),
            "rows",
            COMPACT_PARQUET_OPTIONS,
        ),
        False,
    )
