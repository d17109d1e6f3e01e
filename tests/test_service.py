"""Test the service client against stubbed responses. No network requests are made."""

import io
import json
import re
import uuid
from urllib.error import HTTPError

import pytest

from micspark.sources import lookup_log, service
from micspark.sources.page_log import PageLog
from micspark.sources.service import RecordService, Response, ServiceFailed
from tests.builders import make_raw_record, collect_rows, collect_sorted_rows

BASE_URL = "https://records.invalid/api"


def make_fake_service(log_dir, handler, **options):
    """Create a fake service that logs each request to a file, since requests are made in other processes."""

    def transport(url, _timeout):
        prior_attempts = [path.read_text() for path in log_dir.glob("request-*")].count(
            url
        )
        (log_dir / f"request-{uuid.uuid4()}").write_text(url)
        return handler(url, prior_attempts)

    return RecordService(BASE_URL, transport, page_pause=0, lookup_pause=0, **options)


def read_logged_requests(log_dir):
    return sorted(path.read_text() for path in log_dir.glob("request-*"))


def make_paged_handler(pages):
    def handle_request(url, prior_attempts):
        taxon_id, cursor = re.search(r"taxon_id,(\d+).*cursor\((.*?)\)", url).groups()
        responses = pages.get((int(taxon_id), cursor), [Response(404)])
        return responses[min(prior_attempts, len(responses) - 1)]

    return handle_request


def test_pagination_handles_completion_failure_and_retries_per_pathogen(
    pathogens, tmp_path
):
    body = json.dumps([make_raw_record()])
    pages = {
        (573, "*"): [Response(200, body, "a+/=")],
        (573, "a%2B%2F%3D"): [
            Response(503),
            Response(None),
            Response(200, f'{{"data": {body}}}', "*"),
        ],
        (470, "*"): [Response(200, body, None)],
        (287, "*"): [Response(200, body, "a")],
        (287, "a"): [Response(500)],
        (550, "*"): [Response(200, '{"x": 1}', "a")],
        (1280, "*"): [Response(200, body[:-5], "a")],
    }
    requests_df = make_fake_service(tmp_path, make_paged_handler(pages)).fetch_pages(
        pathogens, "site", 7
    )
    assert collect_sorted_rows(
        PageLog(requests_df).downloads(),
        "taxon_id",
        "records",
        "status",
        "resume_cursor",
    ) == [
        (287, 1, "failed", "a"),
        (470, 1, "complete", None),
        (550, 0, "complete", None),
        (573, 2, "complete", None),
        (1280, 0, "failed", "*"),
        (1352, 0, "failed", "*"),
    ]
    assert (
        requests_df.select("request_id").distinct().count() == requests_df.count() == 8
    )
    assert len(read_logged_requests(tmp_path)) == 12
    assert (
        f"{BASE_URL}/genome_amr/?eq(taxon_id,470)&limit(25000)&cursor(*)&sort(+genome_id)"
        in read_logged_requests(tmp_path)
    )


def test_cold_start_stops_paginating_at_target_record_count(pathogens, tmp_path):
    body = json.dumps(
        [make_raw_record(evidence="Computational Method"), make_raw_record()]
    )
    pages = {
        (573, cursor): [Response(200, body, next_cursor)]
        for cursor, next_cursor in zip("*abc", "abcd")
    }
    client = make_fake_service(tmp_path, make_paged_handler(pages))
    assert client.first_records(pathogens.filter("taxon_id = 573"), 2).count() == 4
    assert len(read_logged_requests(tmp_path)) == 2
    with pytest.raises(ServiceFailed):
        client.first_records(pathogens, 2)


def answer_lookup(url, _earlier):
    ids = re.search(r"genome_id,\((.*?)\)", url)[1].split(",")
    return Response(
        200,
        json.dumps(
            [{"genome_id": i, "collection_date": 2014} for i in ids if i != "573.0"]
        ),
    )


def test_each_id_is_requested_once_in_full_batches(spark, tmp_path):
    ids_df = spark.range(401).selectExpr("concat('573.', id) AS genome_id")
    metadata_df = make_fake_service(tmp_path, answer_lookup).metadata(ids_df)
    assert collect_sorted_rows(metadata_df, "genome_id", "collection_date") == sorted(
        (f"573.{n}", "2014") for n in range(1, 401)
    )
    assert metadata_df.count() == 400
    assert sorted(
        int(re.search(r"limit\((\d+)", url)[1])
        for url in read_logged_requests(tmp_path)
    ) == [11, 210, 210]


def test_failed_lookups_raise_unless_skipping_is_enabled(spark, tmp_path):
    def fail_first_id(url, _earlier):
        return (
            Response(503)
            if "573.1" in url
            else Response(200, '[{"genome_id": "573.2"}]')
        )

    ids_df = spark.range(1, 3).selectExpr("concat('573.', id) AS genome_id")
    with pytest.raises(ServiceFailed):
        make_fake_service(tmp_path, fail_first_id, batch_size=1).metadata(ids_df)
    lenient_client = make_fake_service(
        tmp_path, fail_first_id, batch_size=1, skip_failed_lookups=True
    )
    assert collect_rows(lenient_client.metadata(ids_df), "genome_id") == [("573.2",)]
    assert collect_rows(
        lookup_log.get_failed_requests(lenient_client.fetch_lookups(ids_df)),
        "ids",
        "reason",
    ) == [(1, "http_error")]


@pytest.mark.parametrize(
    ("ids", "sizes"), [(0, []), (400, [200, 200]), (1001, [200] * 5 + [1])]
)
def test_batch_plan(spark, ids, sizes):
    plan_df = lookup_log.plan_batches(
        spark.range(ids).selectExpr("string(id) AS genome_id")
    )
    expected = [(batch_no, size + 10, size) for batch_no, size in enumerate(sizes, 1)]
    assert (
        collect_sorted_rows(plan_df.groupBy("batch_no", "request_limit").count())
        == expected
    )


def test_default_transport_converts_errors_to_responses(monkeypatch):
    http_response = io.BytesIO(b"[]")
    http_response.status, http_response.headers = 200, {"X-Cursor-Mark": "next"}
    outcomes = [
        http_response,
        HTTPError(BASE_URL, 429, "slow down", {}, None),
        TimeoutError(),
    ]

    def fake_urlopen(_request, timeout):
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(service.request, "urlopen", fake_urlopen)
    responses = [service.http_get(BASE_URL, 1) for _ in range(3)]
    assert responses == [Response(200, "[]", "next"), Response(429), Response(None)]
