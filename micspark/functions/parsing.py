"""Parsers for numbers, years, taxon ids and citations in raw fields. Invalid values return null and never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    to_json,
    transform,
    when,
)

from micspark.functions.json_text import json_type

# Validate with these patterns first, since Spark's casts also accept values like '4d', '0x1p3' and 'NaN'.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?))"
)


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    anchored_pattern = rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"
    return nullif(regexp_extract(text, anchored_pattern, 1), lit(""))


def mic_value(text: Column | str) -> Column:
    """Parse a measurement as a double. Combinations ('8/4'), censored values ('<=1') and 'NaN' return null."""
    return _extract_full_match(text, _NUMBER_PATTERN).try_cast("double")


def insertion_year(date_text: Column | str) -> Column:
    """Parse the first four characters as an integer year. The range is not validated: '99' returns 99."""
    prefix = substring(date_text, 1, 4)
    # Fast path: only four digits can cast to 1000 or more, so nearly all rows skip the slower regex.
    year = prefix.try_cast("int")
    return when(year >= 1000, year).otherwise(
        _extract_full_match(prefix, _INTEGER_PATTERN).try_cast("int")
    )


def format_pmids(pmids: Column) -> Column:
    """Join an array of PubMed ids with ';', writing null elements as 'None'."""
    return array_join(pmids.cast("array<string>"), ";", "None")


def pmid_list(text: Column) -> Column:
    """Parse the output of ``format_pmids`` back into an array. Invalid ids become null elements."""
    return transform(
        split(text, ";"),
        lambda item: _extract_full_match(item, _INTEGER_PATTERN).try_cast("long"),
    )


def format_json_pmids(value: Column) -> Column:
    """Format a JSON array or scalar like ``format_pmids``. The number 0 and '' mean no citation and return null."""
    return when(json_type(value) == "array", format_pmids(value)).when(
        ~to_json(value).isin("0", "0.0", '""'), value.cast("string")
    )


def parse_json_taxon_id(value: Column) -> Column:
    """Parse a taxon id from a JSON number (truncated) or a quoted integer. Other values return null."""
    value_type = json_type(value)
    return when(value_type == "number", value.try_cast("long")).when(
        value_type == "string",
        _extract_full_match(value.cast("string"), _INTEGER_PATTERN).try_cast("long"),
    )


def parse_json_integer(value: Column) -> Column:
    """Parse an integral JSON number: 573 and 573.0 are accepted, while 573.9 and "573" return null."""
    long_value = value.try_cast("long")
    return when(
        (json_type(value) == "number") & (long_value == value.try_cast("double")),
        long_value,
    )


def is_finite(number: Column | str) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")
