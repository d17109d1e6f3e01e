"""Explicit schemas for all data that is read or written. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _susceptibility_test_fields(
    taxon_id_type: DataType, value_type: DataType, pmid_type: DataType
) -> StructType:
    """Build the susceptibility test schema. Three fields change type between the source and the fact table."""
    return struct(
        genome_id=TEXT,
        genome_name=TEXT,
        taxon_id=taxon_id_type,
        antibiotic=TEXT,
        measurement=TEXT,
        measurement_sign=TEXT,
        measurement_value=value_type,
        measurement_unit=TEXT,
        laboratory_typing_method=TEXT,
        evidence=TEXT,
        pmid=pmid_type,
        date_inserted=TEXT,
    )


# taxon_id and pmid may be quoted or unquoted in the JSON, and cleaning needs to distinguish the two.
JSON_RECORD = struct(
    struct(id=TEXT), _susceptibility_test_fields(VARIANT, TEXT, VARIANT)
)

ARCHIVED_RECORDS = struct(
    struct(id=TEXT),
    _susceptibility_test_fields(LONG, TEXT, ArrayType(LONG)),
    testing_standard=TEXT,
    fetched_at=TIMESTAMP,
)

RECORDS = struct(
    struct(record_id=TEXT),
    _susceptibility_test_fields(LONG, DOUBLE, TEXT),
    organism=TEXT,
    year_inserted=INT,
)

METADATA = struct(
    genome_id=TEXT,
    isolation_country=TEXT,
    host_name=TEXT,
    host_group=TEXT,
    host_common_name=TEXT,
    collection_date=TEXT,
    genome_quality=TEXT,
    genome_status=TEXT,
    sequencing_status=TEXT,
)

# Columns of the enriched view: record columns first, then genome metadata columns.
ENRICHED_FROM_RECORD = (
    "record_id",
    "genome_id",
    "organism",
    "antibiotic",
    "measurement",
    "measurement_sign",
    "measurement_value",
    "measurement_unit",
    "laboratory_typing_method",
    "year_inserted",
)
ENRICHED_FROM_METADATA = (
    "isolation_country",
    "host_name",
    "host_group",
    "collection_date",
    "genome_quality",
)

GENOMES = struct(METADATA, remarks=TEXT, fetched_at=TIMESTAMP)

RAW_FILES = struct(file_path=TEXT, landed_at=TIMESTAMP, file_text=TEXT)

PAGE_LOG = struct(
    request_id=LONG,
    folder=TEXT,
    run_id=LONG,
    taxon_id=LONG,
    requested_at=TIMESTAMP,
    cursor_mark=TEXT,
    next_cursor_mark=TEXT,
    http_status=INT,
    body=TEXT,
)

LOOKUP_LOG = struct(
    lookup_id=LONG,
    requested_at=TIMESTAMP,
    genome_ids=ArrayType(TEXT),
    http_status=INT,
    body=TEXT,
)

PATHOGENS = struct(taxon_id=LONG, organism=TEXT, short_name=TEXT)
DRUG_PANELS = struct(panel=TEXT, organism=TEXT, antibiotic=TEXT)
REGION_COUNTRIES = struct(country=TEXT, region_name=TEXT)
COHORTS = struct(cohort_id=LONG, organisms=ArrayType(TEXT), year_from=INT, year_to=INT)

# Common keys. A genome id that occurs under two organism labels counts as two isolates.
ISOLATE_KEY = ["organism", "genome_id"]
PAIR_KEY = ["organism", "antibiotic"]
COUNTRY = "isolation_country"
