"""Normalize raw test records into the typed fact table.

Raw records are either typed (``schemas.ARCHIVED_RECORDS``) or read directly from JSON
(``schemas.JSON_RECORD``). Cleaning requires no shuffle and also supports streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from micspark import schemas
from micspark.domain import LAB_EVIDENCE, UNKNOWN_ORGANISM
from micspark.functions import parsing
from micspark.operators.joins import broadcast_if_small


def filter_lab_records(raw: DataFrame) -> DataFrame:
    """Keep laboratory measurements, matching ``evidence`` exactly. Predictions do not count as observations."""
    return raw.filter(col("evidence") == LAB_EVIDENCE)


def add_missing_fields(raw: DataFrame) -> DataFrame:
    """Add a null column for each record field missing from ``raw``."""
    existing = set(raw.columns)
    missing = [
        schemas.ARCHIVED_RECORDS[name]
        for name in schemas.JSON_RECORD.names
        if name not in existing
    ]
    return (
        raw.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing}
        )
        if missing
        else raw
    )


def with_organism(raw: DataFrame, pathogens: DataFrame) -> DataFrame:
    """Look up ``organism`` by taxon id, defaulting to 'Unknown'. For JSON input, only unquoted integers match."""
    taxon_id = col("taxon_id")
    if _is_json_column(raw, "taxon_id"):
        taxon_id = parsing.parse_json_integer(taxon_id)
    organism_lookup = pathogens.select(
        col("taxon_id").alias("labelled_taxon"), "organism"
    )
    joined = raw.join(
        broadcast_if_small(organism_lookup), taxon_id == col("labelled_taxon"), "left"
    )
    return joined.drop("labelled_taxon").fillna(UNKNOWN_ORGANISM, ["organism"])


def parse_fields(raw: DataFrame) -> DataFrame:
    """Parse the measurement, taxon and citations, add ``year_inserted`` and rename ``id`` to ``record_id``."""
    parsed_columns = {
        "measurement_value": parsing.mic_value("measurement_value"),
        "year_inserted": parsing.insertion_year("date_inserted"),
        "pmid": _citation_text(raw),
    }
    if _is_json_column(raw, "taxon_id"):
        parsed_columns["taxon_id"] = parsing.parse_json_taxon_id(col("taxon_id"))
    return raw.withColumns(parsed_columns).withColumnRenamed("id", "record_id")


def normalize_records(
    raw: DataFrame, pathogens: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return laboratory records in the fact table schema (``schemas.RECORDS``), followed by the ``keep`` columns.

    Invalid values become null and their rows are retained. Nothing is deduplicated, trimmed or case-folded.
    """
    lab_records = with_organism(filter_lab_records(add_missing_fields(raw)), pathogens)
    return parse_fields(lab_records).selectExpr(*schemas.RECORDS.names, *keep)


def _is_json_column(raw: DataFrame, column: str) -> bool:
    return raw.schema[column].dataType == schemas.VARIANT


def _citation_text(raw: DataFrame) -> Column:
    if isinstance(raw.schema["pmid"].dataType, ArrayType):
        return parsing.format_pmids(col("pmid"))
    return parsing.format_json_pmids(col("pmid").cast(schemas.VARIANT))
