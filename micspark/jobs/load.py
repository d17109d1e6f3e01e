"""Jobs that overwrite a store's fact table from raw files, stored snapshots or archived records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, col, count_if, inline, when

from micspark import schemas
from micspark.analytics import raw_audits
from micspark.analytics.cleaning import normalize_records
from micspark.analytics.quality import null_profile
from micspark.analytics.reports import records_by_organism
from micspark.functions.json_text import parse_object_fields
from micspark.operators.joins import broadcast_if_small
from micspark.operators.tally import total
from micspark.scratch import delete_materialized, materialize
from micspark.sources.raw_files import NoRawFiles, parsed_files
from micspark.sources.snapshots import SnapshotStore, snapshot_name
from micspark.sources.store import Audits, Store

log = logging.getLogger(__name__)


def load_raw_files(
    files: DataFrame, pathogens: DataFrame, store: Store, keep_if_refused: bool = False
) -> Audits:
    """Load laboratory records from snapshot files, such as those returned by ``read_raw_folder``.

    Each file is parsed once, before the store is modified. A malformed file causes its entire folder to be
    rejected, since a partial load would bias comparisons between pathogens. The new table is published only
    if its row count matches the audit count. With ``keep_if_refused``, ``NoRawFiles`` is raised instead of
    emptying the table when every folder is rejected.
    """
    parsed_df = materialize(parsed_files(files), "parsed_files")
    file_counts = materialize(
        raw_audits.summarize_parsed_files(parsed_df), "file_counts"
    )

    folder_stats = file_counts.groupBy("folder").agg(
        bool_and("valid").alias("valid"), total("lab_records").alias("rows")
    )
    expected_rows, accepted_folder_count, rejected_folder_count = folder_stats.agg(
        total(when(col("valid"), col("rows"))),
        count_if("valid"),
        count_if(~col("valid")),
    ).first()
    if not accepted_folder_count and not rejected_folder_count:
        raise NoRawFiles("No file is named like *_amr_*.json")
    audits = store.save_audits(
        {
            "file_counts": raw_audits.audit_file_load(file_counts),
            "refused_files": raw_audits.find_malformed_files(file_counts),
        }
    )
    if rejected_folder_count:
        log.warning(
            "Folders refused for malformed files: %d; see the refused_files audit",
            rejected_folder_count,
        )
    if keep_if_refused and not accepted_folder_count and store.records.row_count():
        raise NoRawFiles(
            f"Every folder was refused, so the fact table is kept; see {store.root}/audits/refused_files"
        )

    valid_df = parsed_df.join(
        broadcast_if_small(audits["refused_files"]), "folder", "left_anti"
    )
    store.replace_records(normalize_records(valid_df, pathogens), expected_rows)
    delete_materialized(parsed_df, file_counts)
    return audits | _audit_records(store)


def load_snapshots(
    snapshots: SnapshotStore, pathogens: DataFrame, store: Store
) -> Audits:
    """Load all stored snapshots and report each one's raw and laboratory record counts in ``snapshot_counts``.

    Records are not deduplicated across snapshots. The table's row count must match the audit count.
    """
    if snapshots.is_empty():
        raise NoRawFiles(f"There are no snapshots at {snapshots.root}")
    fields = inline(array(parse_object_fields(col("record_json"), schemas.JSON_RECORD)))
    raw_df = materialize(
        snapshots.records().select(snapshot_name().alias("snapshot"), fields),
        "parsed_snapshots",
    )
    audits = store.save_audits(
        {"snapshot_counts": raw_audits.snapshot_counts(raw_df, snapshots.names())}
    )
    expected_rows = audits["snapshot_counts"].agg(total("lab_records")).first()[0]
    store.replace_records(normalize_records(raw_df, pathogens), expected_rows)
    delete_materialized(raw_df)
    return audits | _audit_records(store)


def load_archive(raw_df: DataFrame, pathogens: DataFrame, store: Store) -> int:
    """Load raw records from an existing table and return the verified row count."""
    return store.replace_records(normalize_records(raw_df, pathogens))


def _audit_records(store: Store) -> Audits:
    records = store.records.read()
    return store.save_audits(
        {
            "null_profile": null_profile(records),
            "records_by_organism": records_by_organism(records),
        }
    )
