"""Test the reports and dashboard metrics on 125 synthetic records with hand-calculated expected results."""

import pytest

from micspark import domain, schemas
from micspark.analytics import cohorts, enrichment, geography, quality, reports
from micspark.analytics.cleaning import normalize_records
from micspark.analytics.cohorts import Cohort
from micspark.analytics.lookups import get_region_countries
from micspark.plans.archive import DEFAULT_TABLES, Archive
from tests.builders import (
    AB,
    KP,
    SA,
    make_facts_df,
    make_df,
    genome,
    genomes,
    make_raw_record,
    collect_rows,
    collect_sorted_rows,
)

COLUMNS = (
    "genome_id",
    "organism",
    "antibiotic",
    "measurement_value",
    "laboratory_typing_method",
    "year_inserted",
)
ROWS_WITH_COUNTS = [
    (25, ("573.1", KP, "meropenem", 1.0, "Broth", 2020)),
    (25, ("573.1", KP, "meropenem", 4.0, "Broth", 2020)),
    (49, ("573.10", KP, "amikacin", 8.0, "Broth", 2010)),
    (1, ("573.10", KP, "amikacin", None, "Broth", 2010)),
    (10, ("573.1", KP, "tigecycline", 0.125, "Agar", 2026)),
    (9, ("1280.1", SA, "vancomycin", 2.0, "Broth", 2009)),
    (2, ("1280.2", SA, None, None, None, 2020)),
    (3, (None, "Unknown", "colistin", 1.0, "Agar", None)),
    (1, ("470.1", AB, "imipenem", 16.0, "Broth", 2027)),
]
COUNTRIES = {
    "573.1": "South Africa",
    "573.10": "USA",
    "1280.1": None,
    "1280.2": "Kenya",
    "999.1": "USA",
}


@pytest.fixture(scope="module")
def records(spark):
    return make_facts_df(
        spark,
        [
            dict(zip(COLUMNS, row))
            for count, row in ROWS_WITH_COUNTS
            for _ in range(count)
        ],
    )


@pytest.fixture(scope="module")
def metadata(spark):
    return genomes(spark, [genome(*entry) for entry in COUNTRIES.items()])


@pytest.fixture(scope="module")
def africa(spark):
    return get_region_countries(domain.default_region_countries(spark), domain.AFRICA)


def test_organism_summary(records):
    expected = [(KP, 110, 3, 2), (SA, 11, 1, 2), ("Unknown", 3, 1, 0), (AB, 1, 1, 1)]
    assert collect_rows(reports.organism_summary(records)) == expected


def test_top_antibiotics_break_ties_by_name_and_count_null_antibiotics(records):
    assert collect_rows(reports.top_antibiotics_per_organism(records, k=2)) == [
        (KP, "amikacin", 50),
        (KP, "meropenem", 50),
        (SA, "vancomycin", 9),
        (SA, None, 2),
        ("Unknown", "colistin", 3),
        (AB, "imipenem", 1),
    ]


def test_top_pairs_require_fifty_non_null_mics(records):
    assert collect_rows(reports.top_pairs_mic(records)) == [
        (KP, "meropenem", 50, 50, 2.5, 2.5)
    ]


def test_yearly_coverage_range_is_inclusive(records):
    assert collect_rows(reports.yearly_coverage(records)) == [
        (2010, KP, 50),
        (2020, KP, 50),
        (2020, SA, 2),
        (2026, KP, 10),
    ]


def test_typing_methods(records):
    assert collect_rows(reports.typing_methods(records)) == [
        ("Broth", 110, 3),
        ("Agar", 13, 2),
    ]


def test_clinical_pairs(records, clinical):
    assert collect_rows(reports.clinical_pairs_mic(records, clinical)) == [
        (KP, "meropenem", 50, 1.0, 2.5, 4.0, 2.5),
        (KP, "tigecycline", 10, 0.13, 0.13, 0.13, 0.13),
    ]


def test_default_cohort(records, heatmap):
    assert collect_rows(cohorts.get_filter_options(records)) == [
        (name, 2009, 2026) for name in (AB, KP, SA, "Unknown")
    ]
    assert collect_rows(cohorts.compute_kpis(records)) == [(121, 4, 4, 4)]
    assert collect_rows(cohorts.count_by_organism(records)) == [(KP, 110), (SA, 11)]
    medians_df = cohorts.panel_median_mic(records, heatmap)
    assert collect_sorted_rows(medians_df) == [
        (KP, "amikacin", 8.0, 49),
        (KP, "meropenem", 2.5, 50),
    ]
    assert collect_rows(
        cohorts.mic_matrix(medians_df, ["amikacin", "colistin", "meropenem"])
    ) == [(KP, 8.0, None, 2.5)]


def test_filtered_cohorts(records):
    assert collect_rows(
        cohorts.compute_yearly_trend(records, Cohort([SA, SA, "O'Brien"], 2009, 2019))
    ) == [(2009, SA, 9)]
    assert collect_rows(cohorts.compute_kpis(records, Cohort([AB]))) == [(0, 0, 0, 0)]
    assert collect_rows(cohorts.top_antibiotics(records, SA)) == [
        ("vancomycin", 9),
        (None, 2),
    ]


def test_top_antibiotics_default_to_first_organism_even_without_rows_in_range(records):
    assert collect_rows(cohorts.top_antibiotics(records)) == []
    assert collect_rows(cohorts.top_antibiotics(records, years=(2000, 2027))) == [
        ("imipenem", 1)
    ]


def test_cohort_validates_organism_list_and_year_range():
    with pytest.raises(ValueError, match="at least one"):
        Cohort([])
    with pytest.raises(TypeError):
        Cohort(KP)
    with pytest.raises(ValueError, match="back to"):
        Cohort([KP], 2022, 2015)


def test_country_coverage(records, metadata):
    assert collect_rows(enrichment.metadata_coverage(metadata)) == [(5, 4, 3)]
    assert collect_rows(enrichment.top_countries_by_genomes(metadata)) == [
        ("USA", 2),
        ("Kenya", 1),
        ("South Africa", 1),
    ]
    for enriched_df in (
        enrichment.enrich_records(records, metadata),
        enrichment.count_enriched_records(records, metadata),
    ):
        assert collect_rows(enrichment.enrichment_coverage(enriched_df)) == [
            (125, 112, 89.6)
        ]
        assert collect_rows(enrichment.top_countries_by_records(enriched_df, k=2)) == [
            ("South Africa", 60),
            ("USA", 50),
        ]


def test_regional_metrics(records, metadata, africa):
    summary_df = geography.summarize_region_by_country(records, metadata, africa)
    assert collect_sorted_rows(summary_df) == [
        ("Kenya", SA, 2, None),
        ("South Africa", KP, 60, 1.0),
    ]
    assert collect_rows(geography.compute_region_share(records, metadata, africa)) == [
        (62, 2, 51.2)
    ]
    assert collect_rows(
        geography.compute_region_share(records, metadata.limit(0), africa)
    ) == [(0, 0, 0.0)]


def test_duplicate_metadata_keys_inflate_region_count_but_not_total(
    spark, records, metadata, africa
):
    duplicated_df = metadata.unionByName(genomes(spark, [genome("1280.2", "Ghana")]))
    assert enrichment.enrich_records(records, duplicated_df).count() == 127
    assert collect_rows(
        geography.compute_region_share(records, duplicated_df, africa)
    ) == [(64, 3, 52.9)]


def test_hover_label(spark):
    rows = [("Kenya", "B", 5), ("Kenya", "C", 1_234_567), ("Kenya", "A", 5)]
    counts_df = make_df(
        spark, "isolation_country string, organism string, records long", rows
    )
    label = "<b>Kenya</b><br>  C: 1,234,567<br>  A: 5<br>  B: 5"
    assert collect_rows(geography.country_breakdown(counts_df)) == [
        ("Kenya", 1_234_577, label)
    ]


def test_cleaning_requires_exact_evidence_match_and_fills_missing_columns(
    spark, pathogens
):
    evidence = [
        domain.LAB_EVIDENCE,
        "laboratory method",
        domain.LAB_EVIDENCE + " ",
        domain.PREDICTED_EVIDENCE,
        None,
    ]
    raw_df = make_df(
        spark,
        "id string, evidence string, extra int",
        [make_raw_record(evidence=text) for text in evidence],
    )
    cleaned_df = normalize_records(raw_df, pathogens)
    assert cleaned_df.dtypes == make_facts_df(spark, []).dtypes
    assert collect_rows(
        cleaned_df, "record_id", "organism", "pmid", "year_inserted"
    ) == [("r1", "Unknown", None, None)]


def test_metadata_is_conformed_to_nine_string_columns(spark):
    partial_df = make_df(
        spark, "x int, collection_date int, genome_id string", [(1, 2014, "g")]
    )
    conformed_df = enrichment.conform_metadata(partial_df)
    assert conformed_df.columns == schemas.METADATA.names
    assert collect_rows(conformed_df) == [
        ("g", None, None, None, None, "2014", None, None, None)
    ]


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = make_df(
        spark,
        "`a.b` double, text string",
        [(float("nan"), ""), (None, None), (1.0, "x")],
    )
    assert collect_rows(quality.null_profile(df)) == [("a.b", 2, 3), ("text", 1, 3)]


@pytest.mark.parametrize("table", DEFAULT_TABLES)
def test_missing_tables_fall_back_to_built_in_defaults(
    spark, data_dir, tmp_path, table
):
    archived_df = Archive(spark, data_dir).table(table)
    if table == "region_countries":
        archived_df = archived_df.filter("region_name = 'Africa'")
    assert collect_sorted_rows(
        Archive(spark, str(tmp_path)).table(table)
    ) == collect_sorted_rows(archived_df)
