"""Read and write human-readable, spreadsheet-compatible TSV reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets expect. Preserve leading and trailing whitespace and line breaks.
_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(report: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``folder/name`` with a single ``.tsv`` file that has a header and preserves row order.

    A single task writes the file, so use this for sorted aggregates, not record-level data. Null is written
    as an empty field, and an empty string as two quotes.
    """
    report.coalesce(1).write.mode("overwrite").options(
        **_TSV_OPTIONS, extension="tsv"
    ).csv(f"{folder}/{name}")


def read_report(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a TSV report and add a 1-based row number as ``line_no``."""
    # Empty fields are read as null regardless of nullValue. Its default would make quoted empty strings null too.
    df = (
        spark.read.schema(schema)
        .options(**_TSV_OPTIONS, multiLine="true", nullValue="\0")
        .csv(f"{folder}/{name}")
    )
    # The file is read as one partition, and the lower 33 bits of the id are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return df.withColumn("line_no", (row_index + 1).cast("int"))
