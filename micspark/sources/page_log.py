"""Read the cursor-paginated record service as a table, using its request and response log.

A download is one run's requests for one taxon. It starts at the cursor '*' and follows each page's next
cursor. If a cursor was requested more than once, the last request is used. A download fails at a cursor
with no valid response, retaining the earlier pages. It completes at an empty page, or when the next cursor
is missing or was already visited.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    from_json,
    grouping,
    inline,
    lit,
    posexplode,
    when,
)

from micspark.domain import TOTAL
from micspark.functions.json_text import parse_response_items, json_string
from micspark.operators.chains import MAX_SHORT_CHAIN_LENGTH, traverse_chains
from micspark.operators.joins import as_struct_array, broadcast_if_small
from micspark.operators.projection import with_column_evaluated_once
from micspark.schemas import VARIANT, struct
from micspark.scratch import materialize

FIRST_CURSOR = "*"
RUN_KEY = ["folder", "run_id"]
DOWNLOAD_KEY = [*RUN_KEY, "taxon_id"]

# Each row is an API page of about 10 MB. By default Parquet buffers 100 rows before its first size check.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 4 * 1024 * 1024,
}


class PageLog:
    """Downloads reconstructed from a log with the schema ``schemas.PAGE_LOG``.

    The constructor parses each response body into items once and materializes them. Cursor chains are then
    resolved using only each page's cursors and record count.
    """

    def __init__(
        self, requests_df: DataFrame, short_chain: int = MAX_SHORT_CHAIN_LENGTH
    ):
        parsed_df = requests_df.withColumn(
            "items", parse_response_items(col("http_status"), col("body"))
        ).drop("body")
        self._requests = materialize(
            parsed_df.withColumn("records", array_size("items")),
            "pages",
            LARGE_ROW_PARQUET_OPTIONS,
        )
        self._answers = materialize(_get_latest_responses(self._requests), "answers")
        edges_df = self._answers.select(
            *DOWNLOAD_KEY,
            col("cursor_mark").alias("node"),
            when(col("records") > 0, col("next_cursor_mark")).alias("next"),
        )
        visited_df = traverse_chains(
            edges_df, DOWNLOAD_KEY, FIRST_CURSOR, short_chain
        ).select(
            *DOWNLOAD_KEY,
            col("node").alias("cursor_mark"),
            (col("step") + 1).alias("page_no"),
        )
        self._trail = materialize(
            visited_df.join(self._answers, [*DOWNLOAD_KEY, "cursor_mark"], "left"),
            "page_trail",
        )

    def downloads(self) -> DataFrame:
        """Return one row per download, with ``pages, records, resume_cursor, status, ended_at``."""
        failed_cursor = F.max(when(col("records").isNull(), col("cursor_mark")))
        outcomes_df = self._trail.groupBy(*DOWNLOAD_KEY).agg(
            count_if(col("records") > 0).alias("pages"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
            failed_cursor.alias("resume_cursor"),
            when(failed_cursor.isNull(), "complete")
            .otherwise("failed")
            .alias("status"),
        )
        end_times_df = self._answers.groupBy(*DOWNLOAD_KEY).agg(
            F.max("requested_at").alias("ended_at")
        )
        return outcomes_df.join(end_times_df, DOWNLOAD_KEY, "left")

    def pages(self) -> DataFrame:
        """Return the non-empty pages in each cursor chain: download key, 1-based ``page_no`` and ``items``."""
        visited_df = self._trail.filter(col("records") > 0).select(
            *DOWNLOAD_KEY, "request_id", "page_no"
        )
        pages_df = self._requests.join(
            broadcast_if_small(visited_df), [*DOWNLOAD_KEY, "request_id"]
        )
        return pages_df.select(*DOWNLOAD_KEY, "page_no", "items")

    def records(self) -> DataFrame:
        """Explode ``pages`` into one row per record: download key, ``page_no``, ``position``, ``record_json``."""
        items = posexplode("items").alias("position", "record_json")
        return (
            self.pages()
            .select(*DOWNLOAD_KEY, "page_no", items)
            .withColumn("position", col("position") + 1)
        )

    def identified_records(self) -> DataFrame:
        """Return ``records`` with ``record_id`` and ``genome_id`` extracted where they are JSON strings."""
        ids = from_json("record_json", struct(id=VARIANT, genome_id=VARIANT))
        return with_column_evaluated_once(self.records(), "ids", ids).select(
            *DOWNLOAD_KEY,
            "page_no",
            "position",
            json_string(col("ids.id")).alias("record_id"),
            json_string(col("ids.genome_id")).alias("genome_id"),
            "record_json",
        )

    def summary(self, pathogens_df: DataFrame) -> DataFrame:
        """Return the record count and resume cursor per run and pathogen, plus a total for each run.

        A pathogen that a run never requested is listed with zero records and resumes at the first cursor.
        """
        runs_df = self._answers.select(*RUN_KEY).distinct()
        expected_df = runs_df.select(
            *RUN_KEY,
            inline(as_struct_array(pathogens_df.select("taxon_id", "organism"))),
        )
        resume_cursor = when(col("status").isNull(), FIRST_CURSOR).otherwise(
            col("resume_cursor")
        )
        is_download = grouping("taxon_id") == 0
        return (
            expected_df.join(self.downloads(), DOWNLOAD_KEY, "left")
            .groupingSets(
                [[*DOWNLOAD_KEY, "organism"], RUN_KEY], *DOWNLOAD_KEY, "organism"
            )
            .agg(
                when(is_download, col("organism")).otherwise(TOTAL).alias("name"),
                coalesce(F.sum("records"), lit(0)).alias("records"),
                when(is_download, F.max(resume_cursor)).alias("resume_cursor"),
            )
            .drop("organism")
        )


def _get_latest_responses(requests_df: DataFrame) -> DataFrame:
    """Return the last request's outcome and the latest request time for each download and cursor."""
    return (
        requests_df.groupBy(*DOWNLOAD_KEY, "cursor_mark")
        .agg(
            F.max(F.struct("request_id", "next_cursor_mark", "records")).alias("last"),
            F.max("requested_at").alias("requested_at"),
        )
        .select(*DOWNLOAD_KEY, "cursor_mark", "requested_at", "last.*")
    )
