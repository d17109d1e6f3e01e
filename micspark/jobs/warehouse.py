"""End-to-end warehouse pipelines. Each stage reads the previous stage's stored output, so it can run independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from micspark.analytics.enrichment import MetadataSource
from micspark.jobs.download import download_snapshots
from micspark.jobs.enrich import enrich_store
from micspark.jobs.export import export_reports
from micspark.jobs.load import load_raw_files, load_snapshots
from micspark.operators.tally import COPIES, tally, total
from micspark.schemas import ISOLATE_KEY
from micspark.session import run_concurrently
from micspark.sources.snapshots import SnapshotStore
from micspark.sources.store import Audits, Store


def build_warehouse(
    files: DataFrame,
    pathogens: DataFrame,
    store: Store,
    metadata_source: MetadataSource | None = None,
    keep_if_refused: bool = False,
) -> Audits:
    """Build the fact table, metadata and enriched view from raw snapshot files, and return all audits."""
    return load_raw_files(files, pathogens, store, keep_if_refused) | enrich_store(
        store, metadata_source
    )


def run_full_refresh(
    requests: DataFrame,
    pathogens: DataFrame,
    metadata_source: MetadataSource | None,
    clinical_panel: DataFrame,
    snapshots: SnapshotStore,
    store: Store,
    report_folder: str,
) -> Audits:
    """Run the download, load, enrich and export stages. Return all audits and the six reports, keyed by name."""
    audits = download_snapshots(requests, pathogens, snapshots) | load_snapshots(
        snapshots, pathogens, store
    )
    stage_results = run_concurrently(
        store.spark,
        {
            "enrich": lambda: enrich_store(store, metadata_source),
            "export": lambda: export_reports(
                store.records.read(), clinical_panel, report_folder
            ),
        },
    )
    return audits | stage_results["enrich"] | stage_results["export"]


def summarize_store(store: Store) -> DataFrame:
    """Return record and isolate counts per organism, with their coverage in the metadata and the enriched view."""
    metadata_counts = (
        store.metadata.read()
        .groupBy("genome_id")
        .agg(count("*").alias("matches"), count("isolation_country").alias("located"))
    )
    return (
        tally(store.records.read(), *ISOLATE_KEY)
        .join(metadata_counts, "genome_id", "left")
        .groupBy("organism")
        .agg(
            F.sum(COPIES).alias("fact_rows"),
            count("genome_id").alias("isolates"),
            count("matches").alias("isolates_with_metadata"),
            F.sum(col(COPIES) * coalesce("matches", lit(1))).alias("view_rows"),
            total(col(COPIES) * col("located")).alias("with_country"),
        )
    )
