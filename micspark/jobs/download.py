"""Job that saves the record service's paginated responses as dated raw snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from micspark.analytics.raw_audits import summarize_ingestion
from micspark.operators.joins import broadcast_if_small
from micspark.operators.tally import COPIES
from micspark.sources.page_log import DOWNLOAD_KEY, PageLog
from micspark.sources.snapshots import SnapshotStore
from micspark.sources.store import Audits
from micspark.sources.tables import write_dataset


def download_snapshots(
    requests: DataFrame, pathogens: DataFrame, snapshots: SnapshotStore
) -> Audits:
    """Save each pathogen's downloads and return the ``snapshots`` and ``records_per_pathogen`` audits.

    ``requests`` is an archived page log, or a new one from ``RecordService.fetch_pages``. A failed download
    keeps the pages already fetched, is listed in ``failed_downloads``, and does not block other downloads.
    """
    pathogen_requests = requests.join(
        broadcast_if_small(pathogens), "taxon_id", "left_semi"
    )
    saved_downloads = snapshots.save(PageLog(pathogen_requests), pathogens)

    audit_folder = f"{snapshots.root}/audits"
    snapshot_listing = write_dataset(snapshots.listing(), audit_folder, "snapshots")
    record_counts = snapshot_listing.select("short_name", col("records").alias(COPIES))
    totals = write_dataset(
        summarize_ingestion(record_counts, pathogens, key="short_name"),
        audit_folder,
        "records_per_pathogen",
    )
    return {
        "snapshots": snapshot_listing.select(
            "snapshot", "run_id", "status", "pages", "records"
        ),
        "records_per_pathogen": totals,
        "failed_downloads": saved_downloads.filter(col("status") == "failed").select(
            *DOWNLOAD_KEY, "pages"
        ),
    }
