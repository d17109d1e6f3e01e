"""Audits of raw snapshots before cleaning. Each file is validated independently of the others in its folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    regexp_extract,
    when,
)

from micspark import schemas
from micspark.domain import LAB_EVIDENCE, TOTAL
from micspark.functions.json_text import (
    count_field_types,
    json_string,
    count_objects,
    parse_object_fields,
)
from micspark.operators.projection import union_batches
from micspark.operators.skew import join_lookup
from micspark.operators.tally import row_count, total
from micspark.schemas import VARIANT, TEXT, struct
from micspark.sources.page_log import PageLog
from micspark.sources.raw_files import (
    explode_file_records,
    parsed_files,
    filter_snapshot_files,
)

# Fields compared to detect a changed record between two snapshots.
_COMPARISON_SCHEMA = struct(
    genome_id=TEXT,
    antibiotic=TEXT,
    measurement=TEXT,
    measurement_unit=TEXT,
    evidence=TEXT,
)

# The fields of a combined raw batch that may come from JSON.
_COMBINED_SCHEMA = struct(
    struct(id=TEXT),
    _COMPARISON_SCHEMA,
    date_inserted=TEXT,
    testing_standard=TEXT,
    computational_method=TEXT,
)

_SNAPSHOT_NAME_PATTERN = r"(?s)\A(.*)_amr_[0-9]{8}\.json\z"


def file_counts(files: DataFrame) -> DataFrame:
    """Return each snapshot file's ``folder``, ``valid`` flag, and raw and lab record counts (null if invalid)."""
    return summarize_parsed_files(parsed_files(files, struct(evidence=TEXT)))


def summarize_parsed_files(parsed: DataFrame) -> DataFrame:
    """Compute ``file_counts`` from the output of ``parsed_files``."""
    is_valid = bool_and("well_formed")
    return parsed.groupBy("folder", col("file_path").alias("source_file")).agg(
        is_valid.alias("valid"),
        when(is_valid, count_if("is_record")).alias("raw_records"),
        when(is_valid, count_if(col("evidence") == LAB_EVIDENCE)).alias("lab_records"),
    )


def find_malformed_files(counts: DataFrame) -> DataFrame:
    """Return the ``folder, source_file`` of each file that ``file_counts`` marked invalid."""
    return counts.filter(~col("valid")).select("folder", "source_file")


def audit_file_load(counts: DataFrame) -> DataFrame:
    """Return ``file_counts`` plus a TOTAL row, which is valid if all files are. Files are parsed only once."""
    default_total = counts.sparkSession.range(1).select(
        lit(TOTAL).alias("source_file"), lit(True).alias("valid")
    )
    exploded = counts.withColumn(
        "source_file", explode(array("source_file", lit(TOTAL)))
    )
    is_valid_or_total = bool_and("valid") | (col("source_file") == TOTAL)
    sums = [
        when(is_valid_or_total, total(name)).alias(name)
        for name in ("raw_records", "lab_records")
    ]
    return (
        union_batches(exploded, default_total)
        .groupBy("source_file")
        .agg(bool_and("valid").alias("valid"), *sums)
    )


def snapshot_counts(raw: DataFrame, snapshot_names: DataFrame) -> DataFrame:
    """Count ``raw_records`` and ``lab_records`` per ``snapshot``, including listed snapshots with no records."""
    lab_count = count_if(col("evidence") == LAB_EVIDENCE)
    counts = raw.groupBy("snapshot").agg(
        count("*").alias("raw_records"), lab_count.alias("lab_records")
    )
    return snapshot_names.join(counts, "snapshot", "full").fillna(0)


def summarize_ingestion(
    raw: DataFrame, pathogens: DataFrame, key: str = "taxon_id"
) -> DataFrame:
    """Count raw ``records`` of any evidence type per pathogen ``name``, including zero counts and a TOTAL row."""
    counts = raw.groupBy(key).agg(row_count(raw).alias("records"))
    rolled_up = (
        pathogens.join(counts, key, "left")
        .rollup("organism")
        .agg(total("records").alias("records"))
    )
    name = coalesce("organism", lit(TOTAL)).alias("name")
    return rolled_up.orderBy(asc_nulls_last("organism")).select(name, "records")


def audit_schema_drift(files: DataFrame) -> DataFrame:
    """Count records and files per top-level field and JSON type, and flag the fields in the load schema."""
    return (
        filter_snapshot_files(files)
        .select("file_path", inline(count_field_types(col("file_text"))))
        .groupBy("field", "json_type")
        .agg(
            F.sum("objects").alias("records"),
            count_distinct("file_path").alias("files"),
        )
        .withColumn("loaded", col("field").isin(schemas.JSON_RECORD.names))
    )


def snapshot_diff(files: DataFrame) -> DataFrame:
    """Find records 'added', 'removed' or 'changed' since the previous valid snapshot of a folder and pathogen.

    Each record is replicated for the comparisons with the previous and next snapshots. The comparisons
    are aggregations, so a heavily duplicated ID is combined map-side before the shuffle.
    """
    dated_files = files.filter(col("file_path").rlike(_SNAPSHOT_NAME_PATTERN))
    files_to_compare = join_lookup(
        dated_files, _assign_comparison_sides(dated_files), ["file_path"]
    )
    records = (
        explode_file_records(
            files_to_compare, struct(struct(id=VARIANT), _COMPARISON_SCHEMA)
        )
        .withColumn("record_id", json_string(col("id")))
        .filter(col("record_id").isNotNull())
        .select("record_id", *_COMPARISON_SCHEMA.names, inline("sides"))
    )
    keys = ["new_file", "record_id", "old_file"]
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    return (
        records.groupBy(*keys, *_COMPARISON_SCHEMA.names)
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
        .groupBy(*keys)
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )


def combine_sources(archive: DataFrame, files: DataFrame, pages: PageLog) -> DataFrame:
    """Union the 'archive', 'file' and 'page' sources into one raw batch, keeping duplicates and predictions."""
    page_fields = inline_outer(
        array(parse_object_fields(col("record_json"), _COMBINED_SCHEMA))
    )
    batches = {
        "file": explode_file_records(
            filter_snapshot_files(files).select("file_text"), _COMBINED_SCHEMA
        ),
        "page": pages.records().select(page_fields),
        "archive": archive.to(struct(_COMBINED_SCHEMA, fetched_at=schemas.TIMESTAMP)),
    }
    return union_batches(
        *(
            batch.select(lit(name).alias("source"), "*")
            for name, batch in batches.items()
        )
    )


def _assign_comparison_sides(dated_files: DataFrame) -> DataFrame:
    """Assign comparison ``sides`` (new or old file) to each valid snapshot that has a previous or next one."""
    path = col("file_path")
    # Paths in a series differ only in their eight-digit date, so sorting by path sorts by date.
    series_window = Window.partitionBy(
        regexp_extract(path, _SNAPSHOT_NAME_PATTERN, 1)
    ).orderBy(path)
    new_side = F.struct(path, lag(path).over(series_window), lit(True))
    old_side = F.struct(lead(path).over(series_window), path, lit(False))
    side_type = "struct<new_file: string, old_file: string, is_new: boolean>"
    paired_sides = F.filter(
        "sides",
        lambda side: side["new_file"].isNotNull() & side["old_file"].isNotNull(),
    )
    return (
        dated_files.groupBy(path)
        .agg(bool_and(count_objects(col("file_text")).isNotNull()).alias("valid"))
        .filter("valid")
        .select(
            path,
            array(new_side.cast(side_type), old_side.cast(side_type)).alias("sides"),
        )
        .withColumn("sides", paired_sides)
        .filter(array_size("sides") > 0)
    )
