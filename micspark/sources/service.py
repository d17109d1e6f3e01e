"""Calling the live record service from the executors.

Fetching only logs what was asked and what came back. ``page_log`` and ``lookup_log`` interpret such a
log, so live and archived requests are read by the same rules. A log is written out before it is
returned, because a lazy one would call the service again on every use.
"""

import itertools
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from micspark import schemas
from micspark.domain import LAB_EVIDENCE
from micspark.operators.joins import collect_small
from micspark.operators.projection import unpack_json_objects
from micspark.scratch import materialize
from micspark.sources import lookup_log
from micspark.sources.page_log import FIRST_CURSOR, LARGE_ROW_PARQUET_OPTIONS, PageLog

# What the service expects in a request, and the response header that names the next page.
_HEADERS = {
    "accept": "application/json",
    "content-type": "application/rqlquery+x-www-form-urlencoded",
}
_CURSOR_HEADER = "X-Cursor-Mark"


class Response(NamedTuple):
    """The outcome of one GET. ``status`` is None if no answer came."""

    status: int | None
    body: str | None = None
    next_cursor: str | None = None


Transport = Callable[[str, float], Response]


class ServiceFailed(RuntimeError):
    """Requests that a job cannot do without failed on every attempt."""


def http_get(url: str, timeout: float) -> Response:
    """The default transport."""
    try:
        with request.urlopen(
            request.Request(url, headers=_HEADERS), timeout=timeout
        ) as reply:
            body = reply.read().decode("utf-8", "replace")
            return Response(reply.status, body, reply.headers.get(_CURSOR_HEADER))
    except HTTPError as refusal:
        return Response(refusal.code)
    except (OSError, HTTPException):
        return Response(None)


@dataclass(frozen=True)
class RecordService:
    """An RQL service with the collections ``genome_amr`` and ``genome`` under ``base_url``.

    Times are in seconds. ``connections`` bounds the concurrent lookups. ``transport`` must be picklable.
    """

    base_url: str
    transport: Transport = http_get
    page_size: int = 25_000
    page_timeout: float = 120
    page_pause: float = 0.5
    batch_size: int = lookup_log.BATCH_SIZE
    lookup_timeout: float = 60
    lookup_pause: float = 0.3
    attempts: int = 3
    connections: int = 8
    skip_failed_lookups: bool = False

    def fetch_pages(
        self,
        pathogens: DataFrame,
        folder: str,
        run_id: int,
        enough_lab_records: int | None = None,
    ) -> DataFrame:
        """Page through every pathogen's records and return the log (``schemas.PAGE_LOG``).

        A page's cursor is only known from the page before, so each pathogen is one task, which holds one
        page at a time. With ``enough_lab_records``, paging stops once a pathogen has that many.
        """
        taxa = [row.taxon_id for row in collect_small(pathogens.select("taxon_id"))]
        arrow_schema = to_arrow_schema(schemas.PAGE_LOG)

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in itertools.chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                labels = {"folder": folder, "run_id": run_id, "taxon_id": taxa[index]}
                request_ids = itertools.count(index, len(taxa))
                for entry, request_id in zip(
                    self._pages(taxa[index], enough_lab_records), request_ids
                ):
                    row = {"request_id": request_id, **labels, **entry}
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

        tasks = pathogens.sparkSession.range(len(taxa), numPartitions=max(len(taxa), 1))
        return materialize(
            tasks.mapInArrow(download, schemas.PAGE_LOG),
            "page_log",
            LARGE_ROW_PARQUET_OPTIONS,
        )

    def first_records(self, pathogens: DataFrame, lab_records: int) -> DataFrame:
        """Raw records (``schemas.JSON_RECORD``) that include each pathogen's first ``lab_records`` results.

        A failed download raises: a cold start happens once, and would keep the gap for good.
        """
        log = PageLog(
            self.fetch_pages(
                pathogens, "first_records", 0, enough_lab_records=lab_records
            )
        )
        if failures := log.downloads().where(col("status") == "failed").count():
            raise ServiceFailed(f"{failures} downloads from {self.base_url} failed")
        return unpack_json_objects(
            log.records().select("record_json"), "record_json", schemas.JSON_RECORD
        )

    def fetch_lookups(self, genome_ids: DataFrame) -> DataFrame:
        """Ask for the metadata of distinct genome ids and return the log (``schemas.LOOKUP_LOG``)."""
        arrow_schema = to_arrow_schema(schemas.LOOKUP_LOG)
        fields = ",".join(schemas.METADATA.names)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for planned in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                ids = ",".join(
                    quote(genome_id, safe="") for genome_id in planned["genome_ids"]
                )
                query = f"genome/?in(genome_id,({ids}))&select({fields})&limit({planned['request_limit']})"
                row = {
                    **planned,
                    **self._get(query, self.lookup_timeout, self.lookup_pause),
                }
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

        requests = (
            lookup_log.plan_batches(genome_ids, self.batch_size)
            .groupBy(col("batch_no").alias("lookup_id"), "request_limit")
            .agg(sort_array(collect_list("genome_id")).alias("genome_ids"))
            .repartition(self.connections, "lookup_id")
        )
        return materialize(
            requests.mapInArrow(look_up, schemas.LOOKUP_LOG), "lookup_log"
        )

    def metadata(self, genome_ids: DataFrame) -> DataFrame:
        """The metadata of distinct genome ids; a metadata source for the enrichment job.

        A failed request raises, so that an outage cannot empty the store's geography, unless
        ``skip_failed_lookups`` is set.
        """
        lookups = self.fetch_lookups(genome_ids)
        if not self.skip_failed_lookups and (
            failures := lookup_log.get_failed_requests(lookups).count()
        ):
            raise ServiceFailed(
                f"{failures} metadata requests to {self.base_url} failed"
            )
        return lookup_log.answers(lookups)

    def _pages(self, taxon_id: int, enough_lab_records: int | None) -> Iterator[dict]:
        visited = set()
        still_wanted = (
            float("inf") if enough_lab_records is None else enough_lab_records
        )
        cursor = FIRST_CURSOR
        while cursor is not None and cursor not in visited:
            visited.add(cursor)
            terms = f"eq(taxon_id,{taxon_id})&limit({self.page_size})&cursor({quote(cursor, safe='*')})"
            entry = self._get(
                f"genome_amr/?{terms}&sort(+genome_id)",
                self.page_timeout,
                self.page_pause,
            )
            records = (
                _parse_records(entry["body"]) if entry["http_status"] == 200 else []
            )
            still_wanted -= sum(
                isinstance(r, dict) and r.get("evidence") == LAB_EVIDENCE
                for r in records
            )
            if still_wanted <= 0:
                entry["next_cursor_mark"] = None
            yield {"cursor_mark": cursor, **entry}
            cursor = entry["next_cursor_mark"] if records else None

    def _get(self, query: str, timeout: float, pause: float) -> dict:
        """One request as a log entry. Timeouts, throttling and server errors are tried again."""
        for attempt in itertools.count(1):
            requested_at = datetime.now(UTC)
            status, body, next_cursor = self.transport(
                f"{self.base_url.rstrip('/')}/{query}", timeout
            )
            transient = status is None or status == 429 or status >= 500
            time.sleep(
                pause * 4**attempt if transient and attempt < self.attempts else pause
            )
            if not transient or attempt >= self.attempts:
                return {
                    "requested_at": requested_at,
                    "http_status": status,
                    "body": body,
                    "next_cursor_mark": next_cursor,
                }


def _parse_records(body: str | None) -> list:
    try:
        document = json.loads(body or "")
    except ValueError:
        return []
    match document:
        case [*records] | {"data": [*records]}:
            return records
    return []
