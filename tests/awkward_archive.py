"""A small archive that is far dirtier than real ones, full of ties, nulls, duplicates, unusual strings and skewed keys.

All data, including the deliberately malformed JSON, is synthetic.
"""

import json
import random

from micspark import domain, schemas
from micspark.plans.archive import TABLE_SCHEMAS
from tests.builders import AB, KP, SA, at, page, write_parquet

DRUGS = ["amikacin", "ciprofloxacin", "colistin", "gentamicin", "imipenem", "meropenem"]
ODD_DRUGS = [
    None,
    "",
    "Meropenem",
    " meropenem ",
    "méropénem",
    "MÉROPÉNEM",
    'a\t"b"\r\nc',
    "～",
    "\U0001f9a0",
]
ODD_VALUES = [
    None,
    "",
    "8/4",
    "NaN",
    "4d",
    "0",
    "-1",
    "inf",
    " 4\t",
    ".5",
    "4.",
    "1e3",
    "0.145",
    "0x1p3",
    "1e300",
]
ODD_DATES = [
    None,
    "",
    "99",
    "2020",
    " 202",
    "+201x",
    "2021-02-30T00:00:00.000Z",
    "2031-01-01",
    "2021-03-04T05:06:07Z",
]
COUNTRIES = [
    "Kenya",
    "Kenya",
    "Kenya",
    "Ghana",
    "USA",
    "USA",
    None,
    "",
    "kenya ",
    "Gh\U0001f9a0na",
    "Atlantis",
]
COLLECTION_DATES = [
    "2019-03-01",
    "2019-03-10",
    "2019-03-15",
    "2019-03-16",
    "2019",
    "2030-01",
    "2019-02-30",
    "n/a",
    None,
]
MALFORMED_JSON = [
    "",
    "[",
    '[{"id": "x"}',
    "[] []",
    '[{"id": "x"}] junk',
    "<html>",
    "[{'id': 'x'}]",
]


def write_awkward_archive(folder, seed=1):
    rng = random.Random(seed)
    tables = {
        "ast_records": [
            _random_record(rng) | {"fetched_at": at(rng.randrange(12) / 2)}
            for _ in range(6000)
        ],
        "genomes": [
            _random_genome(rng) | {"fetched_at": at(rng.randrange(9) / 48)}
            for _ in range(330)
        ],
        "raw_files": list(_files(rng)),
        "api_pages": [
            {"request_id": request_id} | row
            for request_id, row in enumerate(_pages(rng))
        ],
        "lookup_responses": [
            _random_lookup(rng, request_id) for request_id in range(25)
        ],
    }
    tables["ast_records"] += tables["ast_records"][:300]
    write_archive(folder, tables)


def write_empty_archive(folder):
    """Write only the reference tables, plus the one empty file and API page that the loaders require."""
    minimal_tables = {
        "raw_files": [("d/x_amr_20240101.json", at(), "[]")],
        "api_pages": [page("*", None, "[]", request_id=1)],
    }
    write_archive(folder, minimal_tables)


def write_archive(folder, tables):
    """Write the given tables, the built-in reference data, four countries and five cohorts. Other tables are empty."""
    panel_rows = [
        (panel, organism, drug)
        for panel, organisms in domain.DRUG_PANELS.items()
        for organism, drugs in organisms.items()
        for drug in drugs
    ]
    reference_tables = {
        "pathogens": domain.PATHOGENS,
        "drug_panels": panel_rows + panel_rows[::3],
        "region_countries": [
            ("Kenya", "Africa"),
            ("Ghana", "Africa"),
            ("Chad", "Africa"),
            ("USA", "Americas"),
        ],
        "cohorts": [
            (1, [KP, KP, None, "Unknown"], 2000, 2026),
            (2, [], 2000, 2026),
            (3, [None], 2000, 2026),
            (4, [SA, AB], 0, 3000),
            (5, [KP], 2022, 2015),
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            folder / f"{name}.parquet",
            schema,
            (reference_tables | tables).get(name, []),
        )


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _skewed_genome_number(rng):
    return 0 if rng.random() < 1 / 3 else rng.randrange(160)


def _random_record(rng):
    genome_number = _skewed_genome_number(rng)
    date_inserted = f"{rng.choice([2005, 2012, 2015, 2016, 2023])}-12-0{rng.randint(1, 3)}T05:0{rng.randrange(3)}:00.000Z"
    return {
        "id": _maybe_edge_case(rng, f"r{rng.randrange(2500)}", [None, "", "hot"], 0.3),
        "genome_id": _maybe_edge_case(rng, f"573.{genome_number}", [None, ""], 0.04),
        "genome_name": rng.choice([None, "", 'strain "A"\t1', "souche é"]),
        "taxon_id": _maybe_edge_case(
            rng, 573 if genome_number % 4 else 470, [None, 1280, 9], 0.05
        ),
        "antibiotic": _maybe_edge_case(rng, rng.choice(DRUGS), ODD_DRUGS),
        "measurement": rng.choice([None, "4", "<=1"]),
        "measurement_sign": _maybe_edge_case(
            rng, "=", [None, "", "<", "<=", ">", ">="], 0.3
        ),
        "measurement_value": _maybe_edge_case(
            rng,
            str(2.0 ** (rng.randint(-2, 0) + 5 * (genome_number % 3 == 0))),
            ODD_VALUES,
            0.1,
        ),
        "measurement_unit": _maybe_edge_case(rng, "mg/L", [None, "mm", "mg/l"], 0.08),
        "laboratory_typing_method": rng.choice([None, "", "Broth", "broth", "Agar\n"]),
        "evidence": _maybe_edge_case(
            rng,
            domain.LAB_EVIDENCE,
            [domain.PREDICTED_EVIDENCE] * 3 + [None, "laboratory method"],
        ),
        "pmid": rng.choice(
            [
                None,
                [],
                [None],
                [genome_number // 2],
                [
                    genome_number // 2,
                    None,
                    genome_number // 2,
                    1000 + genome_number // 7,
                ],
            ]
        ),
        "date_inserted": _maybe_edge_case(rng, date_inserted, ODD_DATES),
    }


def _random_genome(rng):
    values = [
        _maybe_edge_case(
            rng, f"573.{_skewed_genome_number(rng)}", ["", "573.9999"], 0.02
        ),
        rng.choice(COUNTRIES),
        rng.choice([None, "Homo sapiens"]),
        rng.choice([None, "", "Human", "Human"]),
        None,
        rng.choice(COLLECTION_DATES[:4] * 3 + COLLECTION_DATES),
    ]
    return dict(zip(schemas.METADATA.names, values))


def _random_json_records(rng, max_records):
    def make_loosely_typed_record():
        record = _random_record(rng) | {
            "id": rng.choice([None, 7, "7", *(f"r{n}" for n in range(8))]),
            "taxon_id": rng.choice(
                [
                    573,
                    573,
                    573.0,
                    573.9,
                    "573",
                    " 470 ",
                    "573.0",
                    "x",
                    None,
                    True,
                    [573],
                    -1.5,
                ]
            ),
            "pmid": rng.choice([None, [], [1, None, "2"], 0, 7, "0", "", "[1]"]),
            "measurement_value": rng.choice([4, 0.25, "4", "inf", "8/4", "NaN", None]),
            "date_inserted": rng.choice([2019, "2020-01-01", None]),
            "curation": {"evidence": domain.LAB_EVIDENCE, "id": "nested"},
        }
        return {key: value for key, value in record.items() if rng.random() < 0.9}

    return [make_loosely_typed_record() for _ in range(rng.randint(0, max_records))]


def _files(rng):
    shared_records = _random_json_records(rng, 8)
    for folder in ("", "a/", "a/b/", "x_amr_y/", "bad/"):
        for name in ("K", "K_amr_1"):
            for day in ("20240101", "20240102", "20240103", "20240104", "latest"):
                text = json.dumps(
                    shared_records + _random_json_records(rng, 6), indent=1
                )
                if folder == "bad/" and rng.random() < 0.5:
                    text = rng.choice([*MALFORMED_JSON, "[1]", "[null]", "{}"])
                yield f"{folder}{name}_amr_{day}.json", at(
                    rng.randrange(7)
                ), f" {text}\n"
        for name in ("notes.json", "K_AMR_20240101.json", "K_amr_20240101.json.bak"):
            yield folder + name, at(), "not JSON"


def _body(rng, items):
    valid_body = json.dumps(rng.choice([items, {"count": 1, "data": items}]))
    return _maybe_edge_case(
        rng,
        valid_body,
        [
            *MALFORMED_JSON,
            None,
            "null",
            "7",
            '{"data": {"id": "x"}}',
            '{"data": "[1]"}',
        ],
    )


def _pages(rng):
    cursors = ["*", "a", "b", "c", "d"]
    for run_id in range(24):
        for taxon_id in rng.sample([573, 470, 1280, 9], 3):
            for page_index in [*range(rng.random() < 0.1, 4), rng.randrange(4)]:
                items = _random_json_records(rng, 6) + _maybe_edge_case(
                    rng, [], [[None], [3, '{"id": "text"}', [{"id": "inner"}]]]
                )
                yield page(
                    cursors[page_index],
                    _maybe_edge_case(
                        rng, cursors[page_index + 1], [*cursors, None], 0.25
                    ),
                    _body(rng, items),
                    folder=["", "007", "a/b c=%"][run_id % 3],
                    run_id=run_id,
                    taxon_id=taxon_id,
                    requested_at=at(run_id // 6 + rng.random() * 1.1),
                    http_status=_maybe_edge_case(rng, 200, [None, 503], 0.08),
                )


def _random_lookup(rng, request_id):
    results = [
        _random_genome(rng) | {"collection_date": rng.choice([2014, 2014.5, "", None])}
        for _ in range(4)
    ]
    results += rng.choice(
        [[], [{"contigs": 4}], [None, "text", '{"genome_id": "573.1"}']]
    )
    requested_ids = [None, *(f"573.{_skewed_genome_number(rng)}" for _ in range(10))]
    return (
        request_id,
        at(rng.randrange(9) / 48),
        requested_ids,
        _maybe_edge_case(rng, 200, [None, 429], 0.3),
        _body(rng, results),
    )
