"""The command line: one sub-command per job. Each prints the head of what the job reports."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from micspark import schemas
from micspark.analytics.enrichment import MetadataSource, make_table_source
from micspark.analytics.lookups import get_panel_pairs, get_region_countries
from micspark.analytics.sampling import COLD_START_RECORDS
from micspark.domain import AFRICA
from micspark.jobs import dashboard, download, enrich, export, load, warehouse
from micspark.jobs.upsert import CurrentRecords
from micspark.plans.archive import DEFAULT_TABLES, Archive
from micspark.plans.catalog import discover_queries
from micspark.session import get_session
from micspark.sources.raw_files import read_raw_folder
from micspark.sources.service import RecordService, ServiceFailed
from micspark.sources.snapshots import SnapshotStore
from micspark.sources.store import Audits, Store
from micspark.sources.tables import create_empty_df, write_dataset
from micspark.streaming.ingestion import LandedFileIngestion
from micspark.streaming.runner import await_all

_MAX_DISPLAY_ROWS = 40

# The findings that list input which a job had to do without.
_FAILURE_AUDITS = ("failed_downloads", "refused_files")

# Every option, by name: the keyword arguments that argparse gets for it.
_OPTIONS = {
    "raw": {"metavar": "DIR", "help": "folder of *_amr_*.json files"},
    "snapshots": {"metavar": "DIR", "help": "folder of downloaded snapshots"},
    "store": {"metavar": "DIR", "help": "folder of the fact and metadata tables"},
    "out": {"metavar": "DIR", "help": "folder to write to"},
    "work": {
        "metavar": "DIR",
        "help": "where the query keeps its tables; a stream or merge resumes from it",
    },
    "archive": {"metavar": "DIR", "help": "folder of <table>.parquet inputs"},
    "lists": {
        "metavar": "DIR",
        "help": "archive with your own pathogens, drug_panels or region_countries",
    },
    "database": {"help": "catalog database in which to publish the view"},
    "service": {"metavar": "URL", "help": "base URL of the record service"},
    "page-log": {
        "metavar": "PATH",
        "help": "Parquet log of page requests, read instead of the service",
    },
    "genomes": {
        "metavar": "PATH",
        "help": "Parquet table of metadata, read instead of the service",
    },
    "lenient": {
        "action": "store_true",
        "help": "go on without the metadata of lookups that keep failing",
    },
    "site": {
        "default": "raw",
        "help": "name under which a live download is filed (default: raw)",
    },
    "limit": {
        "type": int,
        "default": COLD_START_RECORDS,
        "help": "records per pathogen",
    },
    "organisms": {"nargs": "*", "metavar": "NAME", "help": "default: all"},
    "years": {
        "nargs": 2,
        "type": int,
        "metavar": ("FROM", "TO"),
        "help": "default: all on offer",
    },
    "detail": {"metavar": "NAME", "help": "organism whose antibiotics are ranked"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '5 minutes'; default: stop when caught up",
    },
}


class Commands:
    """The sub-commands, and how their options become inputs."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def download(self) -> Audits:
        """Save every pathogen's records as dated snapshots."""
        return download.download_snapshots(
            self._requests(), self._list("pathogens"), self._snapshots()
        )

    def load(self) -> Audits:
        """Replace the fact table from raw files or downloaded snapshots."""
        if self.options.snapshots:
            return load.load_snapshots(
                self._snapshots(), self._list("pathogens"), self._store()
            )
        return load.load_raw_files(
            self._files(), self._list("pathogens"), self._store(), keep_if_refused=True
        )

    def enrich(self) -> Audits:
        """Look up the tested genomes and publish the enriched view."""
        return enrich.enrich_store(self._store(), self._metadata_source())

    def export(self) -> Audits:
        """Write the six standard reports as tab-separated files."""
        return export.export_reports(
            self._store().records.read(), self._panel("clinical"), self.options.out
        )

    def build(self) -> Audits:
        """Load raw files and enrich them."""
        return warehouse.build_warehouse(
            self._files(),
            self._list("pathogens"),
            self._store(),
            self._metadata_source(),
            keep_if_refused=True,
        )

    def refresh(self) -> Audits:
        """Download, load, enrich and export."""
        return warehouse.run_full_refresh(
            self._requests(),
            self._list("pathogens"),
            self._metadata_source(),
            self._panel("clinical"),
            self._snapshots(),
            self._store(),
            self.options.out,
        )

    def cold_start(self) -> Audits:
        """Build a light store from the first records of each pathogen, unless there is a store."""
        store = self._store()
        raw = (
            create_empty_df(self.spark, schemas.ARCHIVED_RECORDS)
            if store.records.exists()
            else self._first_records()
        )
        dashboard.cold_start(raw, self._list("pathogens"), store, self.options.limit)
        return {}

    def dashboard(self) -> Audits:
        """Write the dashboard's ten data sets for a choice of organisms and years."""
        store, options = self._store(), self.options
        return dashboard.refresh_dashboard(
            store.records.read(),
            store.metadata.read_or_empty(),
            self._panel("heatmap"),
            get_region_countries(self._list("region_countries"), AFRICA),
            options.out,
            options.organisms,
            options.years,
            options.detail,
        )

    def merge(self) -> Audits:
        """Merge raw files into a table with the current version of each record."""
        return {
            "refused_files": CurrentRecords(self.spark, self.options.out).merge_files(
                self._files()
            )
        }

    def watch(self) -> Audits:
        """Append raw files to a fact table as they land, setting malformed ones aside."""
        landed = LandedFileIngestion(self.spark, self.options.out)
        await_all(
            landed.watch(self.options.raw, self._list("pathogens"), self.options.every)
        )
        return {"quarantine": landed.quarantine()}

    def query(self) -> Audits:
        """Run a named query over an archive."""
        name, out = self.options.name, self.options.out
        query = discover_queries()[name]
        stores_tables = "out_dir" in inspect.signature(query).parameters
        result = query(
            self.spark,
            self.options.archive,
            **({"out_dir": self.options.work} if stores_tables else {}),
        )
        return {name: write_dataset(result, out, name) if out else result}

    def _store(self) -> Store:
        return Store(self.spark, self.options.store, self.options.database)

    def _snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.options.snapshots)

    def _files(self) -> DataFrame:
        return read_raw_folder(self.spark, self.options.raw)

    def _list(self, name: str) -> DataFrame:
        folder = self.options.lists or self.options.archive
        return (
            Archive(self.spark, folder).table(name)
            if folder
            else DEFAULT_TABLES[name](self.spark)
        )

    def _panel(self, name: str) -> DataFrame:
        return get_panel_pairs(self._list("drug_panels"), name)

    def _requests(self) -> DataFrame:
        if self.options.page_log:
            return self.spark.read.schema(schemas.PAGE_LOG).parquet(
                self.options.page_log
            )
        run_id = time.time_ns() // 1_000_000
        return RecordService(self.options.service).fetch_pages(
            self._list("pathogens"), self.options.site, run_id
        )

    def _metadata_source(self) -> MetadataSource | None:
        if self.options.genomes:
            return make_table_source(
                self.spark.read.schema(schemas.METADATA).parquet(self.options.genomes)
            )
        if self.options.service:
            return RecordService(
                self.options.service, skip_failed_lookups=self.options.lenient
            ).metadata
        return None

    def _first_records(self) -> DataFrame:
        if self.options.archive:
            return Archive(self.spark, self.options.archive).table("ast_records")
        return RecordService(self.options.service).first_records(
            self._list("pathogens"), self.options.limit
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser. Each sub-command lists the options it needs, needs one of, and may have."""
    parser = argparse.ArgumentParser(
        prog="micspark", description="Antimicrobial susceptibility surveillance."
    )
    parser.set_defaults(**{name.replace("-", "_"): None for name in _OPTIONS})
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, needs: str, one_of: str = "", may_have: str = ""
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        alternatives = (
            sub.add_mutually_exclusive_group(required=True) if one_of else sub
        )
        for group, names, required in (
            (sub, needs, True),
            (alternatives, one_of, False),
            (sub, may_have, False),
        ):
            for name in names.split():
                group.add_argument(f"--{name}", required=required, **_OPTIONS[name])
        return sub

    command(
        Commands.download, "snapshots", one_of="service page-log", may_have="site lists"
    )
    command(Commands.load, "store", one_of="raw snapshots", may_have="database lists")
    command(
        Commands.enrich, "store", one_of="service genomes", may_have="lenient database"
    )
    command(Commands.export, "store out", may_have="lists")
    command(
        Commands.build, "raw store", may_have="service genomes lenient database lists"
    )
    stage_options = "genomes lenient site database lists"
    command(
        Commands.refresh,
        "snapshots store out",
        one_of="service page-log",
        may_have=stage_options,
    )
    command(
        Commands.cold_start,
        "store",
        one_of="service archive",
        may_have="limit database lists",
    )
    command(Commands.dashboard, "store out", may_have="organisms years detail lists")
    command(Commands.merge, "raw out")
    command(Commands.watch, "raw out", may_have="every lists")
    query = command(Commands.query, "archive", may_have="out work")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one sub-command. The exit status is 1 if it was refused, and 3 if it finished without some of its input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("micspark").setLevel(logging.INFO)
    try:
        findings = options.run(
            Commands(SparkSession.getActiveSession() or get_session(), options)
        )
    except (AnalysisException, FileNotFoundError, ServiceFailed, ValueError) as refusal:
        print(f"micspark: {refusal}", file=sys.stderr)
        return 1
    for name, finding in findings.items():
        print(name)
        finding.show(_MAX_DISPLAY_ROWS, truncate=80)
    if gaps := [
        name
        for name in _FAILURE_AUDITS
        if name in findings and not findings[name].isEmpty()
    ]:
        print(
            f"micspark: the result is incomplete; see {' and '.join(gaps)}",
            file=sys.stderr,
        )
        return 3
    return 0
