"""Jobs that load metadata for tested genomes and publish the enriched view."""

from pyspark.sql import DataFrame

from micspark.analytics import enrichment
from micspark.analytics.enrichment import MetadataSource
from micspark.operators.tally import tally
from micspark.scratch import materialize
from micspark.session import run_concurrently
from micspark.sources import lookup_log
from micspark.sources.store import Audits, Store


def enrich_store(store: Store, source: MetadataSource | None) -> Audits:
    """Overwrite the store's genome metadata, publish the view, and return the country coverage audits.

    ``source`` is ``RecordService.metadata`` or the result of ``enrichment.make_table_source``. If it is None,
    the existing metadata is kept, or an empty table is created.
    """
    records = store.records.read()
    if source is not None:
        store.replace_metadata(enrichment.fetch_tested_genome_metadata(records, source))
    steps = {
        "view": store.publish_view,
        "audits": lambda: _audit_coverage(store, records),
    }
    return run_concurrently(store.spark, steps)["audits"]


def load_lookup_log(lookups: DataFrame, store: Store) -> Audits:
    """Overwrite the metadata table with all responses in a lookup log and return the ``failed_lookups`` audit."""
    store.replace_metadata(lookup_log.answers(lookups))
    return store.save_audits(
        {"failed_lookups": lookup_log.get_failed_requests(lookups)}
    )


def _audit_coverage(store: Store, records: DataFrame) -> Audits:
    metadata = store.metadata.read_or_empty()
    country_counts = materialize(
        tally(
            enrichment.count_enriched_records(records, metadata), "isolation_country"
        ),
        "countries",
    )
    return store.save_audits(
        {
            "metadata_coverage": enrichment.metadata_coverage(metadata),
            "enrichment_coverage": enrichment.enrichment_coverage(country_counts),
            "top_countries_by_genomes": enrichment.top_countries_by_genomes(metadata),
            "top_countries_by_records": enrichment.top_countries_by_records(
                country_counts
            ),
        }
    )
