"""Test named queries on small synthetic archives against hand-computed results, covering thresholds, ties and nulls.

By default, a record is a laboratory MIC of 4 mg/L for meropenem on Klebsiella, inserted in 2020.
"""

import json

import pytest

from micspark import domain
from micspark.plans.catalog import discover_queries
from tests.awkward_archive import write_archive
from tests.builders import (
    KP,
    SA,
    at,
    genome,
    nulls_last,
    page,
    make_raw_record,
    collect_sorted_rows,
)

KP_MEROPENEM = (KP, "meropenem")


def record(genome_id="a", level=2, year=2020, **fields):
    defaults = {
        "measurement_value": str(2.0**level),
        "date_inserted": f"{year}-06-15T10:00:00.000Z",
        "fetched_at": at(),
    }
    return make_raw_record(genome_id=genome_id, **defaults | fields)


def file(path, *objects):
    return path, at(), json.dumps(objects)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name, expected, columns=(), **tables):
        write_archive(tmp_path, tables)
        actual = collect_sorted_rows(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )
        expected = sorted(expected, key=nulls_last)
        assert actual == [
            tuple(
                pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in expected
        ]

    return assert_query_result


def test_coverage_cube(expect):
    records = [
        record("a"),
        record("a"),
        record(None, date_inserted=None, antibiotic=None),
    ]
    dated_keys = [(0, KP, 2020, "Kenya"), (1, KP, 2020, None), (2, KP, None, "Kenya")]
    dated_keys += [
        (4, None, 2020, "Kenya"),
        (5, None, 2020, None),
        (6, None, None, "Kenya"),
    ]
    undated_keys = [
        (level, organism, None, None) for level, organism, _, _ in dated_keys
    ]
    totals = [(3, KP, None, None, 3, 1, 1), (7, None, None, None, 3, 1, 1)]
    expected = [
        *((*key, 2, 1, 1) for key in dated_keys),
        *((*key, 1, 0, 0) for key in undated_keys),
        *totals,
    ]
    metadata = [
        genome("a", "USA", fetched_at=at(-1)),
        genome("a", "Kenya"),
        genome("a", "Ghana"),
        genome("a"),
    ]
    expect("coverage_cube", expected, ast_records=records, genomes=metadata)


def test_isolate_growth(expect):
    genome_years = [
        ("a", 2009),
        ("a", 2010),
        ("a", 2010),
        ("a", 2012),
        ("b", 2012),
        (None, 2012),
        ("c", 2027),
    ]
    expected = [
        (KP, 2010, 2, None, 1, 1),
        (KP, 2011, 0, -2, 0, 1),
        (KP, 2012, 3, 3, 1, 2),
    ]
    expect(
        "isolate_growth",
        expected,
        ast_records=[record(genome_id, year=year) for genome_id, year in genome_years],
    )


def test_surveillance_gaps(expect):
    expect(
        "surveillance_gaps",
        [
            ("Chad", 573, "Africa", KP, 0, 0, None),
            ("Kenya", 573, "Africa", KP, 2, 1, 2026),
        ],
        ast_records=[
            *(record("a", year=year) for year in (1999, 2000, 2026, 2027)),
            record("b"),
            record(taxon_id=9),
        ],
        genomes=[
            genome("a", "Chad", fetched_at=at(-1)),
            genome("a", "Kenya"),
            genome("a", "Kenya"),
            genome("b", "kenya"),
        ],
        region_countries=[("Chad", "Africa"), ("Kenya", "Africa")],
        pathogens=[(573, KP, "K")],
    )


def test_panel_completeness(expect):
    records = [
        record("a", antibiotic=drug, measurement_value=None)
        for drug in domain.DRUG_PANELS["clinical"][KP]
    ]
    records += [
        record("b"),
        record("b"),
        record("c", antibiotic="Meropenem"),
        record(None),
        record("d", taxon_id=9),
    ]
    expected = [(KP, "Kenya", 2, 1, 0, 2.5), (KP, None, 1, 0, 1, 0.0)]
    expect(
        "panel_completeness",
        expected,
        ast_records=records,
        genomes=[genome(genome_id, "Kenya") for genome_id in "aab"],
    )


def test_reporting_lag(expect):
    collection_dates = {"a": "2019-05", "b": "2016/2017", "c": "2021", "d": "May 2010"}
    metadata = [
        genome(genome_id, "Kenya", collection_date=raw_date)
        for genome_id, raw_date in collection_dates.items()
    ]
    metadata += [
        genome("a", "Kenya", collection_date="2000"),
        genome("e", collection_date="2030"),
    ]
    records = [*map(record, "abcde"), record("a", year=2024), record("b", year=1999)]
    expect(
        "reporting_lag",
        [("Kenya", 3, 1, 2.5, 4), (None, 1, 1, None, None)],
        ast_records=records,
        genomes=metadata,
    )


def test_publication_summary(expect):
    records = [
        record("a", pmid=[1, 1, None]),
        record(None, pmid=[1, 2], taxon_id=9, antibiotic=None),
        record(pmid=[]),
    ]
    metadata = [genome("a", country) for country in ("Kenya", "Kenya", "Ghana", None)]
    expect(
        "publication_summary",
        [(1, 2, 1, 2, 1, 2), (2, 1, 0, 1, 0, 0)],
        ast_records=records,
        genomes=metadata,
    )


def test_mic_distribution(expect):
    measurements = [
        ("a", "0.06", "<="),
        ("a", "0.064", "="),
        ("b", "0.06", "<="),
        ("c", "8", ">"),
        ("c", "8", "="),
        ("c", "1", "="),
    ]
    records = [
        record(genome_id, measurement_value=value, measurement_sign=sign)
        for genome_id, value, sign in measurements
    ]
    records += [
        record("d", 3),
        record("e", measurement_unit="mm"),
        record("f", measurement_value="0"),
    ]
    expect(
        "mic_distribution",
        [(*KP_MEROPENEM, -4, 2, 1, 0.5, 0.5), (*KP_MEROPENEM, 3, 2, 1, 0.5, 1.0)],
        ast_records=records,
    )


def test_mic50_mic90_by_host(expect):
    records = [record(f"x{n}", n) for n in range(11)] + [
        record(f"h{n}") for n in range(9)
    ] * 2
    metadata = [
        genome(f"h{n}", host_group=group) for n in range(9) for group in ("Human", None)
    ]
    expect(
        "mic50_mic90_by_host",
        [(*KP_MEROPENEM, None, 11, 32.0, 512.0)],
        ast_records=records,
        genomes=metadata,
    )


def test_mic_creep(expect):
    records = [record(str(n), n % 5, 2010 + n % 5) for n in range(10)] + [
        record("0", 9, 2009),
        record("0", -3, 2026),
    ]
    records += [
        record(str(n), year=2020 + n % 2, antibiotic="two years") for n in range(10)
    ]
    records += [
        record(str(n), year=2010 + n, antibiotic="nine isolates") for n in range(9)
    ]
    expect(
        "mic_creep", [(*KP_MEROPENEM, 10, 2010, 2014, 4.0, 2.0)], ast_records=records
    )


def test_africa_vs_rest_mic(expect):
    isolates = [
        ("a", 1, "Kenya"),
        ("b", 3, "Ghana"),
        ("c", 1, "USA"),
        ("d", 2, "USA"),
        ("e", 0, "USA"),
        ("f", 9, "Mars"),
    ]
    records = [
        *(record(genome_id, level) for genome_id, level, _ in isolates),
        record("a", antibiotic="colistin"),
    ]
    metadata = [genome(genome_id, country) for genome_id, _, country in isolates]
    expect(
        "africa_vs_rest_mic",
        [(*KP_MEROPENEM, 2, 3, 4.0, 2.0, 4.5 / 6)],
        ast_records=records,
        genomes=metadata,
    )


def test_lab_vs_predicted_agreement(expect):
    predicted = [
        ("a", 3),
        ("a", -5),
        ("b", 4),
        ("c", 0),
        ("d", 2),
        ("never measured", 2),
    ]
    records = [
        *map(record, "abcde"),
        *(record(*entry, evidence=domain.PREDICTED_EVIDENCE) for entry in predicted),
    ]
    expect(
        "lab_vs_predicted_agreement",
        [(*KP_MEROPENEM, 4, 2, 1, 1, 0.25)],
        ast_records=records,
    )


def test_typing_method_agreement(expect):
    measurements = [
        ("a", 1, "Broth"),
        ("a", 0, "Broth"),
        ("a", 2, "agar"),
        ("a", 5, None),
        ("b", 4, "Broth"),
        ("b", 2, "agar"),
        ("b", 4, ""),
    ]
    records = [
        record(genome_id, level, laboratory_typing_method=method)
        for genome_id, level, method in measurements
    ]
    expected = [
        ("", "Broth", 1, 1, 0.0),
        ("", "agar", 1, 0, -2.0),
        ("Broth", "agar", 2, 1, -0.5),
    ]
    expect("typing_method_agreement", expected, ast_records=records)


def test_retest_discrepancies(expect):
    records = [
        record("a", level, year)
        for level, year in [(0, 2011), (1, 2012), (1, 2013), (3, 2013), (2, 2014)]
    ]
    records += [
        record("a", 9, date_inserted="2015-02-30T10:00:00.000Z"),
        record("b", 9, 2016),
    ]
    expected = [
        ("a", "meropenem", "2013-06-15T10:00:00.000Z", 3, "2012-06-15T10:00:00.000Z", 1)
    ]
    expect("retest_discrepancies", expected, ast_records=records)


def test_isolate_antibiograms(expect):
    records = [
        *map(record, "abcde", [-9, -1, 1, 2, 2]),
        record("d", -9),
        record("e", 7, antibiotic="Zeta"),
    ]
    single_drug_rows = [
        ("a", 1, 0, "meropenem=-9"),
        ("b", 1, 0, "meropenem=-1"),
        ("c", 1, 0, "meropenem=1"),
        ("d", 1, 1, "meropenem=2"),
    ]
    expect(
        "isolate_antibiograms",
        [(KP, *row) for row in [*single_drug_rows, ("e", 2, 1, "Zeta=7;meropenem=2")]],
        ast_records=records,
    )


def test_drug_mic_correlation(expect):
    levels_by_drug = {
        "up": range(10),
        "down": range(0, -20, -2),
        "flat": [1] * 10 + [5],
        "rare": range(9),
    }
    records = [
        record(str(n), level, antibiotic=drug)
        for drug, levels in levels_by_drug.items()
        for n, level in enumerate(levels)
    ]
    expected = [
        (KP, "down", "flat", 10, None),
        (KP, "down", "up", 10, -1.0),
        (KP, "flat", "up", 10, None),
    ]
    expect("drug_mic_correlation", expected, ast_records=records)


def test_approx_mic_quantiles(expect):
    records = [record(level=level) for level in [0] * 35 + [1] * 35 + [2] * 30]
    records += [record(level=1, year=2021)] * 9 + [
        record(year=1999),
        record(measurement_value="inf"),
    ]
    expected = [
        (*KP_MEROPENEM, 2020, 100, 1.0, 2.0, 4.0),
        (*KP_MEROPENEM, None, 109, 1.0, 2.0, 4.0),
    ]
    expect("approx_mic_quantiles", expected, ast_records=records)


def test_approx_dominant_sources(expect):
    records = (
        [record("five", pmid=[7])] * 5
        + [record("three", pmid=[8, 8, None])] * 3
        + [record(None)] * 992
    )
    expect(
        "approx_dominant_sources",
        [("genome", "five", 5), ("publication", "7", 5)],
        ast_records=records,
    )


def test_raw_field_census(expect):
    files = [
        file("K_amr_1.json", {"id": "a", "x": {"id": 1}}, {"id": "a", "x": None}),
        file("K_amr_2.json", {"id": "b"}, {"id": 1.5}),
    ]
    files += [file("K_AMR_3.json", {"id": True}), file("K_amr_4.json", {"id": []}, 7)]
    expected = [
        ("id", "number", 1, 1, True),
        ("id", "string", 3, 2, True),
        ("x", "null", 1, 1, False),
        ("x", "object", 1, 1, False),
    ]
    expect("raw_field_census", expected, raw_files=files)


def test_snapshot_diff(expect):
    old_path = "d/K_amr_20240101.json"
    new_path = "d/K_amr_20240103.json"
    files = [
        file(
            old_path,
            {"id": "same", "antibiotic": None},
            {"id": "edited", "measurement": "4"},
            {"id": "gone"},
            {"id": 1},
        ),
        ("d/K_amr_20240102.json", at(), "["),
        file(
            new_path,
            {"id": "same", "note": 1},
            {"id": "same"},
            {"id": "edited", "measurement": "4.0"},
            {"id": "fresh"},
        ),
        file("e/K_amr_20240104.json", {"id": "first"}),
    ]
    expected = [
        (new_path, "edited", old_path, "changed"),
        (new_path, "fresh", old_path, "added"),
        (new_path, "gone", old_path, "removed"),
    ]
    expect("snapshot_diff", expected, raw_files=files)


def test_validate_records(expect):
    records = [
        record(id="fine", measurement_value=None, year=2026),
        record(
            None,
            id=None,
            antibiotic=None,
            taxon_id=None,
            measurement_value="",
            date_inserted="soon",
        ),
        *[record(id="twice", measurement_value="0", year=1999)] * 2,
    ]
    expected = [("twice", "impossible_value,year_out_of_range")] * 2
    expected += [
        (None, "no_id,no_genome,no_antibiotic,unknown_taxon,unreadable_value,no_year")
    ]
    expect("validate_records", expected, ["record_id", "reasons"], ast_records=records)


def test_antibiotic_spelling_variants(expect):
    names = [
        "colistin",
        "colistin",
        "Colistin",
        "Colistin",
        " colistin",
        "É",
        "é",
        "co listin",
        None,
    ]
    expected = [
        (name, "colistin", "Colistin", count)
        for name, count in [(" colistin", 1), ("Colistin", 2), ("colistin", 2)]
    ]
    expect(
        "antibiotic_spelling_variants",
        expected,
        ast_records=[record(antibiotic=name) for name in names],
    )


def test_snapshot_double_counting(expect):
    records = [
        record(id=record_id)
        for record_id in ("copy", "copy", "later", "revised", None, None)
    ]
    records += [
        record(id="later", fetched_at=at(1)),
        record(id="revised", measurement_value=None),
        record(id="copy", taxon_id=1280),
    ]
    expect(
        "snapshot_double_counting",
        [(KP, 8, 2, 3, 3, 1, 1), (SA, 1, 0, 1, 0, 0, 0)],
        ast_records=records,
    )


def test_mixed_unit_bias(expect):
    measurements = (
        [("1", "mg/L")] * 4
        + [("6", "mg/L"), ("20", None)]
        + [("20", "mm")] * 4
        + [("inf", "mg/L")]
    )
    records = [
        record(measurement_value=value, measurement_unit=unit)
        for value, unit in measurements
    ]
    records += [record(antibiotic="colistin")] * 9 + [
        record(antibiotic="amikacin")
    ] * 10
    expect(
        "mixed_unit_bias",
        [(*KP_MEROPENEM, 10, 5, 4, 13.0, 11.0, 1.0, 2.0)],
        ast_records=records,
    )


def test_join_key_audit(expect):
    metadata = [
        genome("a", "Kenya"),
        genome("b"),
        genome("b"),
        genome("b"),
        genome("c", "Kenya"),
        genome("c"),
    ]
    expected = [
        ("conflicting", 1, 1, 2),
        ("no_key", 1, 0, 1),
        ("repeated", 2, 1, 6),
        ("single", 1, 1, 1),
        ("unmatched", 2, 2, 2),
    ]
    records = [*map(record, "abbcde"), record(None)]
    expect(
        "join_key_audit",
        [(KP, *row) for row in expected],
        ast_records=records,
        genomes=metadata,
    )


def test_unlisted_country_names(expect):
    genome_countries = [
        ("a", " KENYA"),
        ("a", " KENYA"),
        ("b", "Chan"),
        ("b", "Chana"),
        ("b", "Chada"),
        ("b", "Ghad"),
        ("b", "Chand"),
    ]
    genome_countries += [
        ("c", "Ghaa"),
        ("c", "Chaa"),
        ("c", "ha"),
        ("d", ""),
        ("d", "USA"),
        ("untested", "Mars"),
    ]
    expected = [
        ("", 1, 1, None, None),
        (" KENYA", 4, 1, "Kenya", 0),
        ("ha", 1, 1, "Chad", 2),
    ]
    expected += [
        (name, 1, 1, "Chad", 1) for name in ("Chan", "Chada", "Ghad", "Chand", "Chaa")
    ]
    expected += [(name, 1, 1, "Ghana", 1) for name in ("Chana", "Ghaa")]
    metadata = [genome(*row) for row in genome_countries]
    expect(
        "unlisted_country_names",
        expected,
        ast_records=list(map(record, "aabcd")),
        genomes=metadata,
    )


def test_genome_country_history(expect):
    lookups = [
        (0, "Ghana"),
        (0, "Kenya"),
        (0, None),
        (1, "Kenya"),
        (2, None),
        (3, "Kenya"),
        (3, "Kenya"),
    ]
    expected = [
        ("a", 1, "Kenya", at(0), at(2)),
        ("a", 2, None, at(2), at(3)),
        ("a", 3, "Kenya", at(3), None),
    ]
    expect(
        "genome_country_history",
        expected,
        genomes=[genome("a", country, fetched_at=at(day)) for day, country in lookups],
    )


def test_union_record_sources(expect):
    expect(
        "union_record_sources",
        [
            ("archive", "r1", None, at()),
            *[("file", "7", "true", None)] * 2,
            ("page", "p", None, None),
            ("page", None, None, None),
        ],
        ["source", "id", "computational_method", "fetched_at"],
        ast_records=[record(evidence=None)],
        raw_files=[
            file("d/K_amr_1.json", *[{"id": 7, "computational_method": True}] * 2),
            ("d/K_amr_2.json", at(), "[{}"),
        ],
        api_pages=[
            page("*", None, '[{"id": "p"}, 3]', request_id=1),
            page("unreached", None, "[{}]", request_id=2),
        ],
    )


def test_download_summary(expect):
    pages = [
        page("*", "b", "[{}, {}]"),
        page("b", None, "[{}]"),
        page("b", None, "[{}]", http_status=503),
    ]
    pages += [page("*", "*", '{"data": [{}]}', run_id=2)]
    expected = [
        (1, 573, KP, 2, "b"),
        (1, 1280, SA, 0, "*"),
        (1, None, "TOTAL", 2, None),
    ]
    expected += [
        (2, 573, KP, 1, None),
        (2, 1280, SA, 0, "*"),
        (2, None, "TOTAL", 1, None),
    ]
    expect(
        "download_summary",
        [("site", *row) for row in expected],
        api_pages=[
            {"request_id": request_id} | row for request_id, row in enumerate(pages)
        ],
        pathogens=[(573, KP, "K"), (1280, SA, "S")],
    )


def test_resume_metadata_lookup(expect):
    lookups = [
        (1, at(), ["c", "c"], 200, '[{"genome_id": "b"}]'),
        (2, at(), ["c", "d"], 500, '[{"genome_id": "d"}]'),
    ]
    expected = [
        ("c", 2, "not_found"),
        ("d", 1, "request_failed"),
        ("e", 0, "never_asked"),
    ]
    records = [
        *map(record, "abcdee"),
        record(None),
        record("f", evidence=domain.PREDICTED_EVIDENCE),
    ]
    expect(
        "resume_metadata_lookup",
        expected,
        ast_records=records,
        genomes=[genome("a")],
        lookup_responses=lookups,
    )


def test_distinct_genome_ids(expect):
    records = [
        *map(record, ["573.10", "573.10", "573.100", "", None]),
        record("x", evidence="laboratory method"),
    ]
    expect(
        "distinct_genome_ids", [("",), ("573.10",), ("573.100",)], ast_records=records
    )


def test_saved_cohort_kpis(expect):
    records = [
        record("a", year=2000),
        record("a", year=2026),
        record(None, taxon_id=9, antibiotic=None),
        record("b", year=2027),
    ]
    records += [record("s", year=1999, taxon_id=1280)]
    expected = [
        (1, False, 3, 1, 1, 3),
        (2, True, *[None] * 4),
        (3, False, 0, 0, 0, 0),
        (4, False, 1, 1, 1, 1),
        (5, False, 0, 0, 0, 0),
    ]
    expect("saved_cohort_kpis", expected, ast_records=records)


def test_saved_cohort_heatmaps(expect):
    records = [record(level=-3)] * 10 + [record(antibiotic="tigecycline")] * 10
    records += [record(antibiotic="colistin")] * 9 + [
        record(antibiotic="colistin", measurement_value="8/4")
    ]
    expect("saved_cohort_heatmaps", [(1, *KP_MEROPENEM, 0.13, 10)], ast_records=records)


@pytest.mark.parametrize(
    "name, columns, rows",
    [
        (
            "country_organism_counts",
            [],
            [("", KP, 1), ("Kenya", KP, 2), ("Kenya", SA, 2), ("Kenya ", KP, 1)],
        ),
        ("country_totals", [], [("", 1), ("Kenya", 4), ("Kenya ", 1)]),
        (
            "africa_extract",
            ["record_id", "isolation_country"],
            [("1", "Kenya")] * 2 + [("2", "Kenya")] * 2,
        ),
        ("cohort_extract", ["record_id"], list(zip("4567"))),
        ("clinical_panel_extract", ["record_id"], list(zip("13567"))),
    ],
)
def test_counts_by_country_and_extracts(expect, name, columns, rows):
    records = [
        record("a", id="1", year=2000),
        record("a", id="2", taxon_id=1280),
        record("a", id="3", year=2027),
    ]
    records += [
        record("b", id="4", antibiotic="meropenem "),
        record("c", id="5"),
        record("d", id="6"),
        record(None, id="7"),
    ]
    metadata = [
        genome("a", "Kenya"),
        genome("a", "Kenya"),
        genome("b", "Kenya "),
        genome("c", ""),
        genome("d"),
    ]
    expect(name, rows, columns, ast_records=records, genomes=metadata)
