import json

import pytest

from micspark import schemas
from micspark.cli import main
from micspark.jobs.upsert import CurrentRecords
from micspark.streaming.ingestion import LandedFileIngestion
from tests.builders import (
    KP,
    genome,
    page,
    make_raw_record,
    collect_rows,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a temp directory containing a raw file, a page log and genome metadata."""
    raw_json = json.dumps([make_raw_record()] * 12)
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "K_pneumoniae_amr_20240101.json").write_text(raw_json)
    write_parquet(
        tmp_path / "genomes.parquet", schemas.GENOMES, [genome("573.1", "Kenya")]
    )
    write_parquet(
        tmp_path / "pages.parquet",
        schemas.PAGE_LOG,
        [page("*", None, raw_json, request_id=1)],
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_builds_reports_and_dashboard_from_raw_files(spark, run, tmp_path, capsys):
    assert (
        run(
            "build --raw @/raw --store @/store --genomes @/genomes.parquet --database cli_test"
        )
        == 0
    )
    assert "enrichment_coverage" in capsys.readouterr().out
    assert spark.table("cli_test.amr_enriched").count() == 12

    assert run("export --store @/store --out @/reports") == 0
    [report] = (tmp_path / "reports" / "q6_key_clinical_pairs_mic").glob("*.tsv")
    assert (
        report.read_text().splitlines()[1] == f"{KP}\tmeropenem\t12\t4.0\t4.0\t4.0\t4.0"
    )

    assert run("dashboard --store @/store --out @/dashboard --years 2019 2021") == 0
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "dashboard" / "africa_share"))
    ) == [(12, 1, 100.0)]


def test_each_stage_runs_as_separate_command(spark, run):
    assert run("download --page-log @/pages.parquet --snapshots @/snapshots") == 0
    assert run("load --snapshots @/snapshots --store @/store") == 0
    assert (
        run("enrich --store @/store --genomes @/genomes.parquet --database staged") == 0
    )
    assert (
        run(
            "cold-start --store @/store --service https://records.invalid --database staged"
        )
        == 0
    )
    assert (
        collect_rows(spark.table("staged.amr_enriched"), "isolation_country")
        == [("Kenya",)] * 12
    )


def test_refresh_runs_pipeline_end_to_end(run, tmp_path):
    assert (
        run(
            "refresh --page-log @/pages.parquet --snapshots @/snapshots --store @/store --out @/reports"
        )
        == 0
    )
    assert len(list(tmp_path.glob("reports/*/*.tsv"))) == 6


def test_merge_deduplicates_and_watch_keeps_duplicates(spark, run, tmp_path):
    for _ in range(2):
        assert (
            run("merge --raw @/raw --out @/current")
            == run("watch --raw @/raw --out @/landed")
            == 0
        )
    assert CurrentRecords(spark, str(tmp_path / "current")).read().count() == 1
    assert LandedFileIngestion(spark, str(tmp_path / "landed")).read().count() == 12


def test_named_query_writes_results(spark, run, data_dir, tmp_path):
    assert run(f"query organism_summary --archive {data_dir} --out @/results") == 0
    assert (
        spark.read.parquet(str(tmp_path / "results" / "organism_summary")).count() == 7
    )


def test_errors_print_one_line_and_exit_nonzero(run, data_dir, capsys):
    assert run("load --raw @/missing --store @/store") == 1
    assert run("export --store @/store --out @/reports") == 1
    assert run("query mic_creep --archive @/missing") == 1
    assert run(f"cold-start --archive {data_dir} --store @/store --limit 0") == 1
    assert capsys.readouterr().err.count("micspark: ") == 4


def test_exit_code_reports_incomplete_input(run, tmp_path, capsys):
    incomplete_page_log = [
        page("*", "unanswered", json.dumps([make_raw_record()]), request_id=1)
    ]
    write_parquet(tmp_path / "stopped.parquet", schemas.PAGE_LOG, incomplete_page_log)
    assert run("download --page-log @/stopped.parquet --snapshots @/snapshots") == 3
    assert "failed_downloads" in capsys.readouterr().err
    (tmp_path / "raw" / "late").mkdir()
    (tmp_path / "raw" / "late" / "K_amr_1.json").write_text("[")
    assert run("load --raw @/raw --store @/store") == 3
    assert run("load --raw @/raw/late --store @/store") == 1
