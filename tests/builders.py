"""Builders for small test inputs. All records, files and API responses are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from micspark import schemas
from micspark.domain import LAB_EVIDENCE

KP = "Klebsiella pneumoniae"
SA = "Staphylococcus aureus"
AB = "Acinetobacter baumannii"


def at(days=0.0):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    temp_path.rename(path)


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_sorted_rows(df, *columns):
    return sorted(collect_rows(df, *columns), key=nulls_last)


def nulls_last(row):
    return [(value is None, value) for value in row]


def make_raw_record(**fields):
    """Build a valid laboratory record as returned by the API."""
    defaults = {
        "id": "r1",
        "genome_id": "573.1",
        "taxon_id": 573,
        "antibiotic": "meropenem",
        "measurement_value": "4",
        "measurement_unit": "mg/L",
        "evidence": LAB_EVIDENCE,
        "date_inserted": "2020-06-15T10:00:00.000Z",
    }
    return defaults | fields


def make_fact(genome_id="573.1", antibiotic="meropenem", level=0, **fields):
    """Build a cleaned record at the given log2 dilution level."""
    defaults = {
        "genome_id": genome_id,
        "organism": KP,
        "taxon_id": 573,
        "antibiotic": antibiotic,
        "measurement_value": 2.0 ** float(level),
        "measurement_unit": "mg/L",
        "evidence": LAB_EVIDENCE,
        "year_inserted": 2020,
    }
    return defaults | fields


def make_facts_df(spark, rows):
    return make_df(spark, schemas.RECORDS, rows)


def genome(genome_id, country=None, **fields):
    return {
        "genome_id": genome_id,
        "isolation_country": country,
        "fetched_at": at(),
    } | fields


def genomes(spark, rows):
    return make_df(spark, schemas.GENOMES, rows)


def page(cursor, next_cursor, body, **fields):
    request = {
        "folder": "site",
        "run_id": 1,
        "taxon_id": 573,
        "requested_at": at(),
        "http_status": 200,
    }
    return (
        request
        | {"cursor_mark": cursor, "next_cursor_mark": next_cursor, "body": body}
        | fields
    )


def page_log(spark, pages):
    return make_df(
        spark,
        schemas.PAGE_LOG,
        [{"request_id": request_id} | row for request_id, row in enumerate(pages)],
    )


def raw_files(spark, contents_by_path, landed_at=None):
    return make_df(
        spark,
        schemas.RAW_FILES,
        [(path, landed_at or at(), text) for path, text in contents_by_path.items()],
    )
