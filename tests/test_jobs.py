"""Tests for what the batch jobs write to storage. The malformed files and pages are synthetic."""

import json

import pytest
from pyspark.sql.functions import udf

from micspark import domain, schemas
from micspark.analytics.enrichment import make_table_source
from micspark.analytics.lookups import get_region_countries
from micspark.analytics.raw_audits import combine_sources
from micspark.jobs import dashboard, enrich, load, warehouse
from micspark.jobs.download import download_snapshots
from micspark.jobs.upsert import CurrentGenomes, CurrentRecords
from micspark.sources import lookup_log
from micspark.sources.page_log import PageLog
from micspark.sources.raw_files import NoRawFiles, read_raw_folder
from micspark.sources.snapshots import SnapshotStore
from micspark.sources.store import Store
from micspark.sources.tables import Table
from tests.builders import (
    KP,
    SA,
    at,
    make_fact,
    make_facts_df,
    make_df,
    genome,
    genomes,
    page,
    page_log,
    raw_files,
    make_raw_record,
    collect_rows,
    collect_sorted_rows,
)


def body(*ids, **fields):
    return json.dumps(
        [make_raw_record(id=record_id, **fields) for record_id in ids], indent=2
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_load_rejects_subfolders_with_malformed_files(
    spark, pathogens, store, tmp_path
):
    file_contents = {
        "good 100%/K_amr_20240101.json": body("a", "a"),
        "good 100%/K_amr_20240102.json": body("a"),
        "good 100%/S_amr_20240101.json": body(
            "predicted", evidence=domain.PREDICTED_EVIDENCE
        ),
        "good 100%/E_amr_20240101.json": "[]",
        "good 100%/K_AMR_20240101.json": "ignored",
        "cut/K_amr_20240101.json": body("b"),
        "cut/S_amr_20240101.json": body("c")[:-9],
        "empty/K_amr_20240101.json": body("d"),
        "empty/S_amr_20240101.json": "",
    }
    for name, text in file_contents.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(text)

    for _ in range(2):
        audits = load.load_raw_files(
            read_raw_folder(spark, str(tmp_path / "raw")), pathogens, store
        )
        assert collect_rows(store.records.read(), "record_id") == [("a",)] * 3
    rejected = [
        path.split("/raw/")[1]
        for (path,) in collect_sorted_rows(audits["refused_files"], "source_file")
    ]
    assert rejected == ["cut/S_amr_20240101.json", "empty/S_amr_20240101.json"]
    assert ("TOTAL", False, 6, 5) in collect_rows(audits["file_counts"])
    assert ("pmid", 3, 3) in collect_rows(audits["null_profile"])
    assert collect_rows(audits["records_by_organism"]) == [(KP, 3)]


def test_splitting_large_files_does_not_change_load_results(spark, pathogens, tmp_path):
    edge_case_fields = {
        "genome_name": "\n  },\n  {",
        "pmid": [1, None],
        "notes": [{"a": 1}, {"b": [{}]}],
    }
    payload = body(*map(str, range(200)), **edge_case_fields)
    file_contents = {
        "indented+ [1]": payload + "\n",
        "compact": json.dumps(json.loads(payload)),
        "windows": payload.replace("\n", "\r\n"),
        "inline lists": body(*"abcdefgh", notes="here").replace('"here"', '[{"a": 1}]'),
        "empty last record": payload.removesuffix("\n]") + ",\n  {}\n]",
        "last record on one line": payload.removesuffix("\n]")
        + f",\n  {json.dumps(make_raw_record())}\n]",
        "comma after the last record": payload.removesuffix("\n]") + ",\n]",
        "cut after a field": payload[: payload.rindex(',\n    "genome_id"')],
        "cut after a record": payload.removesuffix("\n]"),
        "headless": payload[payload.index('"id"') :],
        "doubled": payload + payload,
    }
    for folder, text in file_contents.items():
        (tmp_path / "raw" / folder).mkdir(parents=True)
        (tmp_path / "raw" / folder / "K_amr_1.json").write_text(text)
        (tmp_path / "raw" / folder / "S_amr_1.json").write_text(body("small"))

    def run_load(split_size):
        store = Store(spark, str(tmp_path / f"store_{split_size}"))
        files = read_raw_folder(spark, str(tmp_path / "raw"), split_size)
        audits = load.load_raw_files(files, pathogens, store)
        sizes = [
            size
            for (size,) in collect_rows(
                files.filter("file_path NOT LIKE '%doubled%'").selectExpr(
                    "len(file_text)"
                )
            )
        ]
        return sizes, [
            collect_sorted_rows(df) for df in (store.records.read(), *audits.values())
        ]

    (file_sizes, expected), (split_sizes, actual) = run_load(10**7), run_load(1000)
    assert len(file_sizes) == 20 and max(split_sizes) < 3000
    assert actual == expected and len(expected[0]) == 4 * 201 + 202 + 9


def test_every_matching_file_is_loaded_or_reported_as_rejected(
    spark, pathogens, store, tmp_path
):
    for name in (
        "s/_K_amr_2.json",
        "_in/K_amr_3.json",
        ".old/deep/K_amr_4.json",
        "K_amr_5.json",
        "latin/K_amr_6.json",
    ):
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(
            body("é").replace("\\u00e9", "é"), "latin-1" if "latin" in name else "utf-8"
        )
    audits = load.load_raw_files(
        read_raw_folder(spark, str(tmp_path / "raw")), pathogens, store
    )
    assert collect_rows(store.records.read(), "record_id") == [("é",)] * 4
    assert collect_rows(audits["refused_files"], "source_file") == [
        (f"file:{tmp_path}/raw/latin/K_amr_6.json",)
    ]


def test_each_payload_is_read_once(spark, pathogens, store, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda text: read_count.add(1) or text)
    files = raw_files(spark, {"d/K_amr_1.json": body("a"), "e/K_amr_1.json": "["})
    files = files.withColumn("file_text", count_reads("file_text"))
    load.load_raw_files(files, pathogens, store)
    assert read_count.value == 2
    CurrentRecords(spark, str(tmp_path)).merge_files(files)
    assert read_count.value == 4
    requests = page_log(spark, [page("*", None, body("a", "b"))]).withColumn(
        "body", count_reads("body")
    )
    assert (
        len(PageLog(requests).identified_records().collect()) == 2
        and read_count.value == 5
    )


def test_all_ingestion_paths_preserve_number_formatting(
    spark, pathogens, store, tmp_path
):
    record = (
        '{"genome_id": 573.10, "measurement": 0.0005, "date_inserted": 20210304.5, "evidence": "Laboratory Method", '
        '"antibiotic": 0.12345678901234567890123, "id": 1e400, "measurement_unit": [-0, {"a": 1.50}], "host_name": 1E2}'
    )
    columns = [
        "genome_id",
        "measurement",
        "date_inserted",
        "antibiotic",
        "measurement_unit",
    ]
    expected = (
        "573.10",
        "0.0005",
        "20210304.5",
        "0.12345678901234567890123",
        '[-0,{"a":1.50}]',
        "1e400",
    )
    files = raw_files(spark, {"d/K_amr_1.json": f"[{record}]"})
    requests = page_log(spark, [page("*", None, f'{{"data": [{record}]}}')])
    snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
    download_snapshots(requests, pathogens, snapshots)
    assert collect_rows(PageLog(requests).records(), "record_json") == [(record,)]
    assert collect_rows(snapshots.records(), "record_json") == [(record,)]
    for job, source in ((load.load_raw_files, files), (load.load_snapshots, snapshots)):
        job(source, pathogens, store)
        assert collect_rows(
            store.records.read(), *columns, "record_id", "year_inserted"
        ) == [(*expected, 2021)]
    combined = combine_sources(
        make_df(spark, schemas.ARCHIVED_RECORDS, []), files, PageLog(requests)
    )
    assert collect_rows(combined, *columns, "id") == [expected] * 2
    lookups = make_df(
        spark, schemas.LOOKUP_LOG, [{"http_status": 200, "body": f"[{record}]"}]
    )
    assert collect_rows(lookup_log.answers(lookups), "genome_id", "host_name") == [
        ("573.10", "1E2")
    ]


def test_load_snapshots_reports_counts_per_snapshot(spark, pathogens, store, tmp_path):
    mixed_body = json.dumps(
        [make_raw_record(), make_raw_record(evidence=domain.PREDICTED_EVIDENCE), 7]
    )
    snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
    download_snapshots(
        page_log(
            spark, [page("*", None, mixed_body), page("*", None, "[]", taxon_id=1280)]
        ),
        pathogens,
        snapshots,
    )
    assert collect_sorted_rows(
        load.load_snapshots(snapshots, pathogens, store)["snapshot_counts"]
    ) == [
        ("site/K_pneumoniae_amr_20240101", 3, 1),
        ("site/S_aureus_amr_20240101", 0, 0),
    ]


def test_nothing_is_written_without_a_matching_file(spark, pathogens, store, tmp_path):
    (tmp_path / "notes.txt").write_text("no snapshot here")
    for files in (
        read_raw_folder(spark, str(tmp_path)),
        raw_files(spark, {"a_amr_b/notes.json": "[]"}),
    ):
        with pytest.raises(NoRawFiles):
            warehouse.build_warehouse(files, pathogens, store)
    with pytest.raises(NoRawFiles):
        load.load_snapshots(SnapshotStore(spark, str(tmp_path)), pathogens, store)
    assert not (tmp_path / "store").exists()


def test_keep_if_refused_preserves_fact_table_when_entire_batch_is_rejected(
    spark, pathogens, store
):
    load.load_raw_files(
        raw_files(spark, {"d/K_amr_1.json": body("a")}), pathogens, store
    )
    invalid_batch = raw_files(
        spark, {"d/K_amr_1.json": body("a"), "d/K_amr_2.json": "["}
    )
    with pytest.raises(NoRawFiles, match="refused"):
        load.load_raw_files(invalid_batch, pathogens, store, keep_if_refused=True)
    assert store.records.read().count() == 1
    load.load_raw_files(invalid_batch, pathogens, store)
    assert store.records.read().count() == 0


def test_build_without_metadata_source_preserves_existing_metadata(
    spark, pathogens, store
):
    files = raw_files(spark, {"d/K_amr_1.json": body("a", "b")})
    source = make_table_source(
        genomes(
            spark, [genome("573.1", "Kenya"), genome("573.1"), genome("573.10", "USA")]
        )
    )
    warehouse.build_warehouse(files, pathogens, store)
    assert collect_rows(warehouse.summarize_store(store)) == [(KP, 2, 1, 0, 2, 0)]
    for metadata_source in (source, None):
        audits = warehouse.build_warehouse(files, pathogens, store, metadata_source)
        assert collect_rows(warehouse.summarize_store(store)) == [(KP, 2, 1, 1, 4, 2)]
        assert collect_rows(audits["metadata_coverage"]) == [(2, 1, 1)]
        assert collect_rows(audits["enrichment_coverage"]) == [
            (store.enriched().count(), 2, 50.0)
        ]
        assert collect_rows(audits["top_countries_by_records"]) == [("Kenya", 2)]


def test_failed_lookups_are_reported_and_produce_no_rows(spark, store):
    payload = '[{"genome_id": "g"}]'
    responses = [(200, payload), (503, payload), (None, None), (200, payload[:-1])]
    lookups = make_df(
        spark,
        schemas.LOOKUP_LOG,
        [(n, at(), ["g"], *response) for n, response in enumerate(responses)],
    )
    failed = enrich.load_lookup_log(lookups, store)["failed_lookups"]
    assert collect_sorted_rows(failed, "lookup_id", "reason") == [
        (1, "http_error"),
        (2, "no_response"),
        (3, "invalid_json"),
    ]
    assert store.metadata.read().count() == 1


def test_later_run_overwrites_only_same_day_snapshot(spark, pathogens, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))

    def download(*pages):
        return download_snapshots(page_log(spark, pages), pathogens, snapshots)

    first_run = [page("*", "a", body("a")), page("a", "a", body("b", "c"))]
    next_day_run = [
        page("*", "a", body("d"), run_id=2),
        page("a", None, "[]", run_id=2, requested_at=at(1)),
    ]
    audits = download(*first_run, *next_day_run)
    assert {(KP, 4), (SA, 0), ("TOTAL", 4)} <= set(
        collect_rows(audits["records_per_pathogen"])
    )

    expected = [
        ("site/K_pneumoniae_amr_20240101", 3, "failed", 0, 0),
        ("site/K_pneumoniae_amr_20240102", 2, "complete", 1, 1),
    ]
    assert (
        collect_sorted_rows(
            download(page("*", None, None, run_id=3, http_status=None))["snapshots"]
        )
        == expected
    )
    assert collect_sorted_rows(download(*first_run)["snapshots"]) == expected
    assert [
        json.loads(text) for (text,) in collect_rows(snapshots.records(), "record_json")
    ] == [make_raw_record(id="d")]


def test_snapshots_share_part_files_and_reruns_reclaim_storage(
    spark, pathogens, tmp_path
):
    snapshots = SnapshotStore(spark, str(tmp_path))
    requests = page_log(
        spark, [page("*", None, body(str(n)), folder=f"site{n}") for n in range(60)]
    )
    for _ in range(3):
        snapshots.save(PageLog(requests), pathogens)
    stored = collect_rows(snapshots.records(), "folder", "record_json")
    assert sorted(
        (folder, json.loads(text)["id"]) for folder, text in stored
    ) == sorted((f"site{n}", str(n)) for n in range(60))
    assert len(list(tmp_path.rglob("part-*"))) < 30
    assert len(list(tmp_path.glob("batches/*"))) == 2


def test_json_lines_snapshots_are_retained_until_overwritten(
    spark, pathogens, tmp_path
):
    days = ["20240101", "20240102"]
    for day in days:
        (
            partition_dir := tmp_path
            / f"records/folder=site/short_name=K_pneumoniae/day={day}"
        ).mkdir(parents=True)
        (partition_dir / "part-0.txt").write_text('{"id": "old"}\n')
    schema = "folder string, short_name string, day string, run_id long, status string, pages long"
    manifest = make_df(
        spark, schema, [("site", "K_pneumoniae", day, 1, "complete", 1) for day in days]
    )
    Table(spark, str(tmp_path / "manifest"), manifest.schema).replace(manifest)
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.save(
        PageLog(page_log(spark, [page("*", None, '[{"id": "new"}]', run_id=2)])),
        pathogens,
    )
    assert collect_sorted_rows(snapshots.records(), "day", "record_json") == list(
        zip(days, ['{"id": "new"}', '{"id": "old"}'])
    )


def test_resumed_run_completes_snapshot(spark, pathogens, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    pages = [page("*", "a", body("a")), page("a", None, body("b"))]
    for logged_pages, expected in (
        (pages[:1], ("failed", 1)),
        (pages, ("complete", 2)),
    ):
        stored = download_snapshots(
            page_log(spark, logged_pages), pathogens, snapshots
        )["snapshots"]
        assert collect_rows(stored, "status", "records") == [expected]


def test_refresh_can_be_retried_after_any_table_write_fails(
    spark, pathogens, clinical, store, tmp_path, monkeypatch
):
    requests = page_log(spark, [page("*", None, body("a", "b"))])
    source = make_table_source(genomes(spark, [genome("573.1", "Kenya")]))
    snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
    failed_paths = set()
    original_replace = Table.replace

    def fail_once_per_table(table, *args, **kwargs):
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InterruptedError
        return original_replace(table, *args, **kwargs)

    def refresh():
        return warehouse.run_full_refresh(
            requests,
            pathogens,
            source,
            clinical,
            snapshots,
            store,
            str(tmp_path / "out"),
        )

    monkeypatch.setattr(Table, "replace", fail_once_per_table)
    for _ in ("manifest", "records", "metadata", "hot genomes"):
        with pytest.raises(InterruptedError):
            refresh()
    assert collect_rows(refresh()["q1_records_by_organism"]) == [(KP, 2, 1, 1, 1)]
    assert collect_sorted_rows(store.enriched(), "record_id", "isolation_country") == [
        ("a", "Kenya"),
        ("b", "Kenya"),
    ]
    assert len(list((tmp_path / "out").glob("*/*.tsv"))) == 6


def test_cold_start_limits_lab_records_and_preserves_existing_store(
    spark, pathogens, store
):
    rows = [
        make_raw_record(
            id="predicted", genome_id="1", evidence=domain.PREDICTED_EVIDENCE
        ),
        make_raw_record(id="no genome", genome_id=None),
        make_raw_record(id="z", genome_id="10"),
        *[make_raw_record(id="copy", genome_id="9")] * 3,
        make_raw_record(id="unlisted", taxon_id=9),
        make_raw_record(id="only", taxon_id=1280, genome_id=None),
    ]
    raw_records = make_df(spark, schemas.ARCHIVED_RECORDS, rows)
    assert dashboard.cold_start(raw_records, pathogens, store, limit=3) == 4
    assert dashboard.cold_start(raw_records, pathogens, store, limit=1) == 4
    assert collect_sorted_rows(store.enriched(), "record_id") == [
        ("copy",),
        ("copy",),
        ("only",),
        ("z",),
    ]
    assert store.metadata.read().columns == schemas.METADATA.names


def test_mic_matrix_schema_is_stable_when_panel_changes(spark, heatmap, tmp_path):
    africa = get_region_countries(domain.default_region_countries(spark), domain.AFRICA)
    reduced_panel = heatmap.filter("antibiotic != 'tobramycin'")
    tables = dashboard.refresh_dashboard(
        make_facts_df(spark, [make_fact()] * 10),
        genomes(spark, []),
        reduced_panel,
        africa,
        str(tmp_path),
    )
    assert tables["mic_matrix"].columns == ["organism", *domain.HEATMAP_DRUGS]


def test_dashboard_validates_and_applies_filters(spark, heatmap, tmp_path):
    records = make_facts_df(
        spark,
        [
            make_fact(),
            make_fact(antibiotic="oxacillin", organism=SA, year_inserted=2012),
        ],
    )
    africa = get_region_countries(domain.default_region_countries(spark), domain.AFRICA)

    def refresh(**filters):
        return dashboard.refresh_dashboard(
            records, genomes(spark, []), heatmap, africa, str(tmp_path), **filters
        )

    with pytest.raises(ValueError, match="at least one"):
        refresh(organisms=[])
    assert not list(tmp_path.iterdir())
    assert collect_rows(
        refresh(organisms=[SA, KP])["top_antibiotics_for_organism"]
    ) == [("oxacillin", 1)]
    filtered_tables = refresh(years=(2015, 2026), detail_organism=SA)
    assert collect_rows(filtered_tables["cohort_by_organism"]) == [(KP, 1)]
    top_antibiotics = spark.read.parquet(str(tmp_path / "top_antibiotics_for_organism"))
    assert (top_antibiotics.columns, top_antibiotics.count()) == (
        ["antibiotic", "times_tested"],
        0,
    )


def test_stale_upsert_does_not_restore_withdrawn_record(spark, tmp_path):
    current = CurrentRecords(spark, str(tmp_path))
    archive = make_df(
        spark,
        schemas.ARCHIVED_RECORDS,
        [make_raw_record(id=i, fetched_at=at(1)) for i in "abc"],
    )
    current.merge_records(archive)
    incoming_files = {
        "d/K_amr_1.json": body("a", evidence=domain.PREDICTED_EVIDENCE),
        "d/K_amr_2.json": body("b", "new", measurement_value=8),
        "refused/K_amr_1.json": body("c", measurement_value=64),
        "refused/K_amr_2.json": "[",
    }
    rejected = current.merge_files(raw_files(spark, incoming_files, at(2)))
    current.merge_records(archive)
    assert collect_rows(rejected, "source_file") == [("refused/K_amr_2.json",)]
    assert collect_sorted_rows(current.read(), "record_id", "measurement_value") == [
        ("b", 8.0),
        ("c", 4.0),
        ("new", 8.0),
    ]


def test_newer_null_overwrites_older_metadata(spark, tmp_path):
    current = CurrentGenomes(spark, str(tmp_path))
    current.merge_lookups(
        make_df(
            spark, schemas.LOOKUP_LOG, [(1, at(5), ["g"], 200, '[{"genome_id": "g"}]')]
        )
    )
    current.merge_genomes(genomes(spark, [genome("g", "Kenya"), genome("h", "Ghana")]))
    stored = collect_sorted_rows(
        current.read(), "genome_id", "isolation_country", "version_at"
    )
    assert stored == [("g", None, at(5)), ("h", "Ghana", at())]
