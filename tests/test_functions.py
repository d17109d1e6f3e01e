import json
import math
import random
from datetime import date

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, lit, parse_json

from micspark.functions import dates, json_text, parsing, rounding, strict_json
from micspark.schemas import TEXT, struct
from tests.builders import at, make_df, collect_rows


def evaluate(spark, column_fn, inputs, data_type="string"):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [result for (result,) in collect_rows(input_df.select(column_fn(col("x"))))]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_mic_value(spark):
    numbers = {
        "4": 4,
        " 4\t": 4,
        " 4": 4,
        ".5": 0.5,
        "4.": 4,
        "+1e3": 1000,
        "-1": -1,
        "0": 0,
    }
    infinite = {"inf": math.inf, "-Infinity": -math.inf, "+INF": math.inf}
    invalid = [
        "8/4",
        "<=1",
        "4d",
        "4f",
        "0x1p3",
        "0,5",
        "",
        ".",
        "NaN",
        "1_0",
        "٤",
        "1e",
        "4\x00",
        None,
    ]
    check(spark, parsing.mic_value, numbers | infinite | dict.fromkeys(invalid))


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.eE+- dinf", max_size=6), min_size=100, max_size=200)
)
def test_mic_value_matches_python_float(spark, texts):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert evaluate(spark, parsing.mic_value, texts) == [
        try_parse_float(text) for text in texts
    ]


def test_insertion_year(spark):
    years = {
        "2020-02-05T10:00:00Z": 2020,
        "20201": 2020,
        "99": 99,
        " 99 x": 99,
        " 99": 99,
        "-123": -123,
        "+5": 5,
    }
    invalid = ["20-01-01", "unknown", "", "20.1", "2e1", "٢٠٢٠", "- 1", "12\x00", None]
    check(spark, parsing.insertion_year, years | dict.fromkeys(invalid))


def test_json_taxon(spark):
    def parse_taxon(text):
        value = parse_json(text)
        return array(
            parsing.parse_json_taxon_id(value), parsing.parse_json_integer(value)
        )

    integers = dict.fromkeys(["573", "573.0", "5.73e2"], [573, 573])
    coercible = dict.fromkeys(['"573"', '" +573 "', "573.9"], [573, None])
    invalid = dict.fromkeys(
        ['"573.0"', '"x"', "true", "null", "[573]", "1e30", None], [None, None]
    )
    check(spark, parse_taxon, integers | coercible | invalid | {"-1.9": [-1, None]})


def test_json_pmid(spark):
    lists = {"[1, 2]": "1;2", "[1, null]": "1;None", "[]": "", '["a"]': "a"}
    scalars = {"7": "7", '"0"': "0", '"[1]"': "[1]"} | dict.fromkeys(
        ["0", "0.0", '""', "null", None]
    )
    check(
        spark, lambda text: parsing.format_json_pmids(parse_json(text)), lists | scalars
    )


def test_pmid_list_parses_serialized_pmids(spark):
    check(
        spark,
        parsing.pmid_list,
        {"1;None;3": [1, None, 3], "7": [7], "": [None], None: None},
    )


def test_round_mic(spark):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        0.145: 0.14,
        2.0: 2.0,
        math.inf: math.inf,
        None: None,
    }
    check(spark, rounding.round_mic, cases, "double")


def test_percent_of_matches_python_rounding(spark):
    counts = [*range(2001), 50_000]
    percentages = evaluate(
        spark, lambda count: rounding.percent_of(count, lit(2000)), counts, "long"
    )
    assert percentages == [round(100 * count / 2000, 1) for count in counts]
    check(spark, lambda total: rounding.percent_of(lit(0), total), {0: 0.0}, "long")


def test_dilution_level(spark):
    check(
        spark,
        rounding.dilution_level,
        {0.06: -4, 0.064: -4, 1.0: 0, 1.4: 0, 1.5: 1, 1000.0: 10},
        "double",
    )


def test_date_functions_parse_strictly_and_use_utc(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-2-29", "2024-02", "2024-02-29 ", "2024-02-29\n", None]
    )
    check(spark, dates.iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid)
    invalid = dict.fromkeys(
        ["2024-01-01T24:00:00.000Z", "2024-01-01T12:00:00Z", "2024-02-30T12:00:00.000Z"]
    )
    check(spark, dates.iso_instant, {"2024-01-01T12:00:00.000Z": at(0.5)} | invalid)
    check(
        spark,
        dates.utc_day,
        {at(0.99): date(2024, 1, 1), at(-19723.5): date(1969, 12, 31)},
        "timestamp",
    )


def make_corrupted_json():
    """Generate synthetic JSON documents with random character deletions, insertions and truncations."""
    rng = random.Random(0)
    originals = [
        '[{"id": "a", "n": [1, {"x": null}]}, {}]',
        '{"n": 2, "data": [{"id": "b"}, 3, "c", null]}',
        "[]",
    ]
    documents = {
        *originals,
        "",
        "null",
        '"[]"',
        "[NaN]",
        '[{"id": "a", "id": "b"}]',
        '[], null], "x": [1',
    }
    for _ in range(4000):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            inserted = rng.choice(["", "", *"[]{},:\"' \t\\1x", ",null]", ",null]}"])
            text = text[:pos] + inserted + rng.choice([text[pos:], text[pos + 1 :], ""])
        documents.add(text)
    return sorted(documents)


def parse_json_strict(text):
    """Return the parsed document in a one-element list, or None if the text is not valid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return None


def test_parses_valid_json_and_rejects_malformed_json(spark):
    def apply_parsers(text):
        objects = json_text.parse_object_array(text, struct(id=TEXT))
        items = json_text.parse_response_items(lit(200), text)
        return F.struct(
            json_text.is_json(text), array_size(objects), array_size(items), items
        )

    documents = make_corrupted_json()
    for text, result in zip(documents, evaluate(spark, apply_parsers, documents)):
        is_json, object_count, item_count, items = result.values()
        parsed = parse_json_strict(text)
        match parsed:
            case [[*expected]] | [{"data": [*expected]}]:
                pass
            case _:
                expected = []
        is_object_array = parsed == [expected] and all(
            isinstance(item, dict) for item in expected
        )
        assert is_json == (parsed is not None), text
        assert object_count == (len(expected) if is_object_array else None), text
        assert item_count == (len(expected) if parsed else None), text
        assert [json.loads(item) for item in items or []] == expected, text


def test_split_json_array_preserves_items_and_validity():
    longer_texts = [
        f'[{{"a": "\\ud83d\\ude00"}}, -1.5e+3, [true, null],\n{text[1:]}'
        for text in make_corrupted_json()
    ]
    for i, text in enumerate(make_corrupted_json() + longer_texts):
        chunk_size = i % 9 + 1
        parts = strict_json.split_json_array(
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        )
        parsed_doc, parsed_parts = parse_json_strict(text), [
            parse_json_strict(part) for part in parts
        ]
        if parsed_doc and isinstance(parsed_doc[0], list):
            assert [item for (part,) in parsed_parts for item in part] == parsed_doc[
                0
            ], text
        else:
            assert not all(
                part and isinstance(part[0], list) for part in parsed_parts
            ), text
