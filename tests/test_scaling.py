"""Test the query plan properties that determine scalability on a large cluster."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from micspark import schemas
from micspark.analytics import agreement, cohorts, enrichment, geography, sampling
from micspark.jobs.upsert import CurrentGenomes
from micspark.operators import joins, neighbors
from micspark.operators.skew import join_lookup
from micspark.plans.archive import Archive
from micspark.plans.catalog import discover_queries
from micspark.plans.statements import load_statements
from micspark.sources.page_log import PageLog
from micspark.sources.store import Store
from micspark.streaming.ingestion import LateMetadataEnrichment
from tests.awkward_archive import write_awkward_archive
from tests.builders import KP, at, collect_rows
from tests.compare import assert_matches_sql, connect

# Archive columns each query may read, in addition to evidence and taxon_id.
COLUMNS_READ = {
    "organism_summary": {"genome_id", "antibiotic"},
    "top_antibiotics_per_organism": {"antibiotic"},
    "top_pairs_mic": {"antibiotic", "measurement_value"},
    "yearly_coverage": {"date_inserted"},
    "typing_methods": {"laboratory_typing_method"},
    "clinical_pairs_mic": {"antibiotic", "measurement_value"},
    "cohort_kpis": {"genome_id", "antibiotic", "date_inserted"},
    "africa_share": {"genome_id", "date_inserted"},
    "surveillance_gaps": {"genome_id", "date_inserted"},
    "saved_cohort_heatmaps": {"antibiotic", "measurement_value", "date_inserted"},
    "mic_creep": {
        "genome_id",
        "antibiotic",
        "measurement_value",
        "measurement_unit",
        "date_inserted",
    },
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_plan_has_one_pruned_scan_and_no_python_udfs_or_cross_joins(
    spark, data_dir, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(discover_queries()[name](spark, data_dir))
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "ast_records" in line
    ]
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == COLUMNS_READ[
        name
    ] | {"evidence", "taxon_id"}
    assert "EqualTo(evidence,Laboratory Method)" in scan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_cohort_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, data_dir, settings, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    store = Store(spark, str(tmp_path))
    store.replace_records(Archive(spark, data_dir).records())
    plan = get_physical_plan(
        cohorts.compute_kpis(store.records.read(), cohorts.Cohort([KP], 2015, 2016))
    )
    assert re.search(rf"PartitionFilters: \[[^\]]*{KP}", plan)
    assert "GreaterThanOrEqual(year_inserted,2015)" in plan
    years = [
        pq.read_table(file)["year_inserted"].drop_null().to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert years and all(file_years == sorted(file_years) for file_years in years)


@pytest.fixture
def skewed(spark, settings, monkeypatch):
    """Disable broadcast joins and return a DataFrame in which a third of the rows share one genome_id."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS record_id",
        "if(id % 3 = 0, 'control', string(id)) AS genome_id",
        "'x' AS organism",
    )


def test_join_to_own_aggregate_splits_skewed_partition(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("genome_id").count(), ["genome_id"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def in_the_view(spark, records, metadata, folder):
    store = Store(spark, str(folder), hot_rows=1000)
    store.replace_records(records.limit(1))
    store.replace_metadata(metadata)
    store.publish_view()
    store.replace_records(records)
    return store.enriched()


def in_an_extract(spark, records, metadata, folder):
    return enrichment.enrich_records(records, metadata, hot_rows=1000)


def in_a_sample(spark, records, metadata, folder):
    sampled_df = sampling.get_sampled_records(
        records, sampling.sample_isolates(records, share=1), hot_rows=1000
    )
    return sampled_df.withColumn("isolation_country", lit("Kenya"))


def after_two_metadata_merges(spark, records, metadata, folder):
    records.write.parquet(f"{folder}/arrived_records")
    for day, country in enumerate(["Ghana", "Kenya"]):
        updates_df = metadata.withColumns(
            {"isolation_country": lit(country), "fetched_at": lit(at(day))}
        )
        CurrentGenomes(spark, str(folder)).merge_genomes(updates_df)
    return LateMetadataEnrichment(spark, str(folder)).read(hot_rows=1000)


@pytest.mark.parametrize(
    "joined", [in_the_view, in_an_extract, in_a_sample, after_two_metadata_merges]
)
def test_hot_and_null_join_keys_are_spread_across_partitions(
    spark, skewed, settings, tmp_path, joined
):
    settings({"spark.sql.adaptive.enabled": "false"})
    null_key_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "string(id) AS record_id", "'x' AS organism"
    )
    records = skewed.unionByName(null_key_df, allowMissingColumns=True).to(
        schemas.RECORDS
    )
    metadata = (
        skewed.select("genome_id", lit("Kenya").alias("isolation_country"))
        .distinct()
        .to(schemas.METADATA)
    )
    rows = collect_rows(
        joined(spark, records, metadata, tmp_path),
        spark_partition_id(),
        "record_id",
        "isolation_country",
    )
    assert (
        len(rows)
        == len({record_id for _, record_id, _ in rows})
        == (60_000 if joined is in_a_sample else 80_000)
    )
    assert sum(country == "Kenya" for *_, country in rows) == 60_000
    assert max(Counter(partition_id for partition_id, *_ in rows).values()) < 7000


def test_neighbor_search_bounding_box_checks_scale_near_linearly(spark, monkeypatch):
    def count_box_checks(num_points):
        join_row_counts = []

        def join_lookup_spy(df, lookup, keys):
            joined_df = join_lookup(df, lookup, keys)
            join_row_counts.append(joined_df.count() if "parent" in keys else 0)
            return joined_df

        monkeypatch.setattr(neighbors, "join_lookup", join_lookup_spy)
        vector = "transform(sequence(1, 4), axis -> pmod(hash(id, axis), 16)) AS vector"
        neighbors.find_nearest_neighbors(
            spark.range(num_points).selectExpr(
                "'x' AS group", "string(id) AS id", vector
            ),
            5,
            16,
        )
        return sum(join_row_counts)

    assert 0 < count_box_checks(8000) < 7 * count_box_checks(2000)


@pytest.mark.parametrize(
    "name",
    [
        "top_pairs_mic",
        "africa_spotlight",
        "mixed_unit_bias",
        "approx_mic_quantiles",
        "mic_distribution",
    ],
)
def test_bucketed_quantiles_match_reference_sql_with_one_scan(
    spark, tmp_path, monkeypatch, settings, name
):
    monkeypatch.setattr("micspark.operators.quantiles.ONE_TASK_BYTES", 0)
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    write_awkward_archive(tmp_path)
    result_df = discover_queries()[name](spark, str(tmp_path))
    assert_matches_sql(result_df, connect(str(tmp_path)), load_statements()[name])
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("ast_records")
        == 1
    )


HOT_KEY_PATHS = {
    "read_paged_records": lambda archive: PageLog(
        archive.table("api_pages"), short_chain=3
    ).identified_records(),
    "genome_country_history": lambda archive: geography.build_country_history(
        archive.table("genomes"), hot_rows=3
    ),
    "retest_discrepancies": lambda archive: agreement.retest_discrepancies(
        archive.records(), hot_rows=25
    ),
}


@pytest.mark.parametrize("name", HOT_KEY_PATHS)
def test_hot_key_path_matches_reference_sql(spark, tmp_path, name):
    write_awkward_archive(tmp_path, seed=3)
    result_df = HOT_KEY_PATHS[name](Archive(spark, str(tmp_path)))
    assert_matches_sql(result_df, connect(str(tmp_path)), load_statements()[name])
