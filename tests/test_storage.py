import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from micspark import filesystem, schemas, scratch
from micspark.schemas import LONG, TEXT, struct
from micspark.sources import tsv
from micspark.sources.keyed_table import KeyedTable
from micspark.sources.store import Store
from micspark.sources.tables import RowCountMismatch, Table
from tests.builders import (
    KP,
    SA,
    make_fact,
    make_facts_df,
    make_df,
    genome,
    genomes,
    collect_rows,
    collect_sorted_rows,
)

ID_SCHEMA = struct(id=LONG)
VERSIONED_SCHEMA = struct(key=TEXT, time=LONG, value=TEXT)


def test_table_can_be_replaced_from_its_own_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd name"), ID_SCHEMA)
    assert not table.exists() and table.read_or_empty().count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    for _ in range(3):
        assert table.replace(table.read().withColumn("id", col("id") + 10)) == 2
    assert collect_sorted_rows(table.read()) == [(30,), (31,)]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    (tmp_path / "neighbour.txt").write_text("kept")
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "executor lost").isNull())
        )
    with pytest.raises(RowCountMismatch):
        table.replace(spark.range(5), expected_rows=6)
    assert table.read().count() == 2
    assert table.replace(spark.range(3)) == table.read().count() == 3
    assert (tmp_path / "neighbour.txt").exists()


@pytest.mark.parametrize("part_rows", [1, 5, 1000])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, part_rows):
    rng = random.Random(part_rows)
    batches = [
        [
            (
                rng.choice([None, *"abcdefghijkl"]),
                rng.randrange(3),
                rng.choice([None, "x", "y"]),
            )
            for _ in range(9)
        ]
        for _ in range(4)
    ]
    table, merged_rows = (
        KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, part_rows),
        [],
    )
    for batch in [*batches, [], batches[1]]:
        table.merge(make_df(spark, VERSIONED_SCHEMA, batch))
        merged_rows += [row for row in batch if row[0] is not None]
        latest_by_key = {
            row[0]: row
            for row in sorted(merged_rows, key=lambda row: (row[1], row[2] or ""))
        }
        assert collect_sorted_rows(table.read()) == sorted(latest_by_key.values())


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, part_rows=2)
    table.merge(make_df(spark, VERSIONED_SCHEMA, [("a", 1, "old")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", raise_interrupted)
        table.merge(
            make_df(spark, VERSIONED_SCHEMA, [(key, 2, "lost") for key in "axyz"])
        )
    assert collect_rows(table.read()) == [("a", 1, "old")]
    table.merge(make_df(spark, VERSIONED_SCHEMA, [("a", 2, "new"), ("b", 1, "next")]))
    assert collect_sorted_rows(table.read()) == [("a", 2, "new"), ("b", 1, "next")]


def test_small_merge_rewrites_one_partition_and_read_avoids_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, part_rows=100)
    table.merge(
        make_df(spark, VERSIONED_SCHEMA, [(str(key), 1, "old") for key in range(1000)])
    )
    files_before = set(table.read().inputFiles())
    updates_df = make_df(spark, VERSIONED_SCHEMA, [("7", 2, "new")])
    table.merge(updates_df)
    assert (
        len(files_before) == 16
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert ("7", 2, "new") in (
        partition_rows := collect_rows(table.read_around(updates_df))
    ) and len(partition_rows) < 100
    assert (
        table.read().count() == 1000
        and "Exchange" not in table.read()._jdf.queryExecution().toString()
    )


def test_initial_load_defers_partitioning_to_next_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, part_rows=100)
    rows = [(str(key), 1, "old") for key in range(1000)]
    table.merge(
        make_df(spark, VERSIONED_SCHEMA, [(None, 1, "no key")]), more_follow=True
    )
    assert collect_rows(table.read()) == []
    table.merge(
        make_df(
            spark,
            VERSIONED_SCHEMA,
            [*rows, *rows, ("7", None, "undated"), (None, 9, "no key")],
        ),
        more_follow=True,
    )
    assert collect_sorted_rows(table.read()) == sorted(rows) and table._layout() == (
        1,
        1000,
        {0: 0},
    )
    table.merge(
        make_df(spark, VERSIONED_SCHEMA, [("7", 0, "older"), ("x", 2, None)]),
        more_follow=True,
    )
    assert len(table.read().inputFiles()) == 16
    table.merge(make_df(spark, VERSIONED_SCHEMA, [("y", 2, "new")]))
    assert collect_sorted_rows(table.read()) == sorted(
        [*rows, ("x", 2, None), ("y", 2, "new")]
    )
    assert table._layout()[:2] == (16, 1002)


def test_merge_of_all_partitions_avoids_row_count_scan(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, part_rows=100)
    scanned_files = []
    updates_df = make_df(
        spark, VERSIONED_SCHEMA, [(str(key), 1, "old") for key in range(150)]
    )

    def track_input_files(action):
        return lambda df: scanned_files.extend(df.inputFiles()) or action(df)

    with monkeypatch.context() as patch:
        for name in ("count", "collect"):
            patch.setattr(
                type(updates_df),
                name,
                track_input_files(getattr(type(updates_df), name)),
            )
        table.merge(updates_df)
        table.merge(updates_df.withColumn("time", lit(2)))
    assert [path for path in scanned_files if "/manifest/" not in path] == []
    assert (
        collect_rows(table.read(), "time") == [(2,)] * 150
        and table._layout().rows == 150
    )


def test_report_round_trip_preserves_row_order_and_special_characters(spark, tmp_path):
    texts = [
        "tab\there",
        '"quoted"',
        " outer ",
        "line\nbreak",
        "cr\r\nlf",
        "\r",
        "é\U0001f9a0",
        "#1",
        "\\",
        "",
        None,
    ]
    rows = list(zip(itertools.cycle(texts), range(300)))
    report_df = make_df(spark, "text string, n long", rows).repartition(4).orderBy("n")
    tsv.write_report(report_df, str(tmp_path), "report")
    stored_df = tsv.read_report(spark, str(tmp_path), "report", report_df.schema)
    assert collect_rows(stored_df) == [(text, n, n + 1) for text, n in rows]


def test_report_is_single_tsv_file_overwritten_on_rerun(spark, tmp_path):
    for rows, expected in (
        ([("a", 1.5), (None, None)], "name\tmic\na\t1.5\n\t\n"),
        ([], "name\tmic\n"),
    ):
        tsv.write_report(
            make_df(spark, "name string, mic double", rows), str(tmp_path), "report"
        )
        assert [path.read_text() for path in (tmp_path / "report").glob("*.tsv")] == [
            expected
        ]


def test_view_reflects_changes_to_underlying_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store"))
    store.replace_records(
        make_facts_df(spark, [make_fact("g1"), make_fact("g2", organism=SA)])
    )
    store.publish_view()
    assert store.enriched().columns == [
        *schemas.ENRICHED_FROM_RECORD,
        *schemas.ENRICHED_FROM_METADATA,
    ]
    assert collect_sorted_rows(store.enriched(), "organism", "isolation_country") == [
        (KP, None),
        (SA, None),
    ]
    store.replace_metadata(
        genomes(spark, [genome("g1", "Kenya"), genome("g1", "Ghana")])
    )
    for _ in range(2):
        store.replace_records(make_facts_df(spark, [make_fact("g1")]))
        assert collect_sorted_rows(
            store.enriched(), "organism", "isolation_country"
        ) == [(KP, "Ghana"), (KP, "Kenya")]


def test_ensure_view_creates_only_missing_objects(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.ensure_view()
    store.replace_records(make_facts_df(spark, [make_fact("g1")]))
    store.replace_metadata(genomes(spark, [genome("g1", "Kenya")]))
    table_versions = (store.records.edition(), store.metadata.edition())
    store.ensure_view()
    assert collect_rows(store.enriched(), "isolation_country") == [("Kenya",)]

    spark.sql(
        f"CREATE OR REPLACE VIEW {store.view_name} AS SELECT 'customised' AS note"
    )
    store.ensure_view()
    assert collect_rows(store.enriched()) == [("customised",)]
    assert (store.records.edition(), store.metadata.edition()) == table_versions


def test_managed_table_with_same_name_is_never_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.amr_records")
    with pytest.raises(ValueError, match="another database"):
        Store(spark, str(tmp_path), "occupied").publish_view()
    assert spark.table("occupied.amr_records").count() == 3


def test_store_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Store(spark, str(tmp_path), "a; b")


def test_intermediate_results_are_written_to_shared_folder(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        scratch.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_only_application_scratch_folders_can_be_removed(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    file = materialized_df.inputFiles()[0]
    scratch.delete_materialized(materialized_df)
    assert not filesystem.exists(spark, file)
    with pytest.raises(OSError, match="not a temporary folder"):
        filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_except_in_local_mode():
    checkpoint_dirs = [None]

    def make_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_session("yarn"))
    assert (
        scratch.get_shared_folder(make_session("local[2]"))
        == scratch.get_shared_folder(make_session("local[2]"))
        == checkpoint_dirs[1]
    )
