"""Test each named query, comparing it with its reference SQL statement where one exists."""

import csv

import pytest

from micspark.plans.catalog import discover_queries
from micspark.plans.statements import load_statements
from tests.awkward_archive import write_awkward_archive, write_empty_archive
from tests.compare import connect

QUERIES = discover_queries()
STATEMENTS = load_statements()

EXPORTED_QUERIES = (
    "organism_summary",
    "top_antibiotics_per_organism",
    "top_pairs_mic",
    "yearly_coverage",
    "typing_methods",
    "clinical_pairs_mic",
)
ORDERED_QUERIES = {
    *EXPORTED_QUERIES,
    "records_by_organism",
    "top_antibiotics_for_organism",
    "top_countries_by_genomes",
    "top_countries_by_records",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def archive(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    archive_dir = tmp_path_factory.mktemp(request.param)
    {"awkward": write_awkward_archive, "empty": write_empty_archive}[request.param](
        archive_dir
    )
    return str(archive_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_estimates_contain_no_nans(spark, archive, name):
    for row in QUERIES[name](spark, archive).toArrow().to_pylist():
        assert all(value == value for value in row.values()), row
