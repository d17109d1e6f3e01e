"""Streaming results must converge to the batch result regardless of batching, input order, restarts and replays."""

import json
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from micspark import schemas
from micspark.plans.archive import Archive
from micspark.plans.streams import queries
from micspark.sources.keyed_table import KeyedTable
from micspark.streaming.ingestion import LandedFileIngestion
from micspark.streaming.runner import await_all
from micspark.streaming.summaries import MonthlyCoverage
from tests.builders import (
    KP,
    at,
    genome,
    make_raw_record,
    collect_rows,
    collect_sorted_rows,
    write_parquet,
)
from tests.compare import connect

STREAMED_TABLES = {
    "stream_landed_files": ["raw_files"],
    "stream_upsert_records": ["ast_records"],
    "stream_enrich_late_metadata": ["ast_records", "genomes"],
    "stream_monthly_coverage": ["ast_records"],
    "stream_country_counts": ["ast_records"],
    "stream_clinical_medians": ["ast_records"],
    "stream_new_high_mics": ["ast_records"],
}


def backdate(path, days):
    """Set an old modification time on a file, as can happen when it is copied from elsewhere."""
    os.utime(path, (at(-days).timestamp(),) * 2)


def remove_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class LandingZone:
    """An archive folder that receives batches of records and metadata."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def deliver(self, records=(), genomes=()):
        self.deliveries += 1
        filename = f"{self.deliveries}.parquet"
        write_parquet(
            self.folder / "ast_records.parquet" / filename,
            schemas.ARCHIVED_RECORDS,
            records,
        )
        write_parquet(
            self.folder / "genomes.parquet" / filename, schemas.GENOMES, genomes
        )

    def run(self, query):
        return query(self.spark, str(self.folder), str(self.folder / "out"))


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_record_is_visible_immediately_and_updated_by_late_metadata(inbox):
    def collect_countries():
        return collect_rows(
            inbox.run(queries.stream_enrich_late_metadata), "isolation_country"
        )

    inbox.deliver(records=[make_raw_record(fetched_at=at())])
    assert collect_countries() == [(None,)]
    inbox.deliver(genomes=[genome("573.1", "Kenya", fetched_at=at(900))])
    assert collect_countries() == [("Kenya",)]
    inbox.deliver(genomes=[genome("573.1", "Zambia", fetched_at=at(5))])
    assert collect_countries() == [("Kenya",)]


def test_late_arriving_record_retracts_alert(inbox):
    def make_measurements(*values_and_days):
        return [
            make_raw_record(measurement_value=value, fetched_at=at(day))
            for value, day in values_and_days
        ]

    def collect_alerts():
        return collect_sorted_rows(
            inbox.run(queries.stream_new_high_mics), "mic", "previous_high"
        )

    inbox.deliver(
        make_measurements(("1", 1), ("4", 3), ("4", 4), ("32", 5)),
        [genome("573.1", "Kenya")],
    )
    assert collect_alerts() == [(1.0, None), (4.0, 1.0), (32.0, 4.0)]
    inbox.deliver(make_measurements(("8", 2)))
    assert collect_alerts() == [(1.0, None), (8.0, 1.0), (32.0, 8.0)]


def test_country_counts_recover_from_failure_between_writes(inbox, monkeypatch):
    original_merge = KeyedTable.merge

    def fail_isolate_merge(table, updates_df):
        if table.key == "isolate":
            raise InterruptedError
        original_merge(table, updates_df)

    inbox.deliver([make_raw_record(fetched_at=at())], [genome("573.1", "Kenya")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_isolate_merge)
        inbox.run(queries.stream_country_counts)
    inbox.deliver([make_raw_record(fetched_at=at(1))])
    assert collect_rows(inbox.run(queries.stream_country_counts)) == [
        ("Kenya", KP, 2, 1)
    ]


def test_running_stream_keeps_output_table_up_to_date(spark, inbox):
    inbox.deliver([make_raw_record(fetched_at=at())])
    coverage = MonthlyCoverage(spark, str(inbox.folder / "out"))
    query = coverage.start(
        Archive(spark, str(inbox.folder)).record_stream(), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(coverage.read()) == [("2020-06", KP, 1, 1)]
        inbox.deliver(
            [
                make_raw_record(date_inserted="2024-01-01", fetched_at=at(days))
                for days in (30.9, 31)
            ]
        )
        # Wait twice: the first call may return after a trigger that listed the folder just before the new file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert collect_sorted_rows(coverage.read()) == [
            ("2020-06", KP, 1, 1),
            ("2024-01", KP, 2, 1),
        ]
    finally:
        query.stop()


def test_landed_files_are_ingested_once_or_quarantined(spark, pathogens, tmp_path):
    raw_dir = tmp_path / "raw"
    ingestion = LandedFileIngestion(spark, str(tmp_path / "out"))
    (raw_dir / "site").mkdir(parents=True)
    assert ingestion.read().count() == 0
    # The second file is intentionally truncated.
    for day, text in enumerate(
        [
            json.dumps([make_raw_record()]),
            '[{"id": ',
            "[]",
            json.dumps([make_raw_record()]),
        ]
    ):
        (raw_dir / "site" / f"K_amr_{day}.json").write_text(text)
        backdate(raw_dir / "site" / f"K_amr_{day}.json", days=30 * day)
        await_all(ingestion.watch(str(raw_dir), pathogens))
    assert [
        path[-12:] for (path,) in collect_sorted_rows(ingestion.read(), "source_file")
    ] == ["K_amr_0.json", "K_amr_3.json"]
    assert [path[-12:] for (path,) in collect_rows(ingestion.quarantine())] == [
        "K_amr_1.json"
    ]

    (raw_dir / "site" / "K_amr_4.json").touch()
    (raw_dir / "site" / "_K_amr_5.json").write_text(json.dumps([make_raw_record()]))
    await_all(ingestion.watch(str(raw_dir), pathogens))
    assert [path[-6:] for (path,) in collect_sorted_rows(ingestion.quarantine())] == [
        "1.json",
        "4.json",
        "5.json",
    ]
