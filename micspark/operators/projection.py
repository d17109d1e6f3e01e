"""Projection and union helpers that encapsulate Spark evaluation details."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline
from pyspark.sql.types import StructType

from micspark.functions.json_text import parse_object_fields


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column for an expensive expression, such as file parsing, evaluating it once per row.

    The optimizer inlines a regular column's expression into every filter that references it, and may defer
    evaluation until after a sort. Generators act as an optimization barrier, so the value is produced by
    exploding a single-element array.
    """
    return df.withColumn(name, explode(array(expression)))


def unpack_json_objects(
    df: DataFrame, json_column: str, schema: StructType
) -> DataFrame:
    """Replace a JSON string column with the top-level fields in ``schema``, dropping rows that are not objects."""
    other_columns = [name for name in df.columns if name != json_column]
    objects = df.filter(col(json_column).startswith("{"))
    return objects.select(
        *other_columns, inline(array(parse_object_fields(col(json_column), schema)))
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
