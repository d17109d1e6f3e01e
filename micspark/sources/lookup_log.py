"""Plan batched genome lookup requests and parse their request log (``schemas.LOOKUP_LOG``).

A request is successful if its status is 200 and its body is valid JSON. Only successful requests yield results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
)

from micspark import schemas
from micspark.functions.json_text import parse_response_items, is_json
from micspark.operators.projection import (
    union_batches,
    unpack_json_objects,
    with_column_evaluated_once,
)
from micspark.operators.ranking import assign_random_ranks

BATCH_SIZE = 200

# Added to the id count to get a request's result limit, since a genome may be returned twice.
REQUEST_LIMIT_MARGIN = 10


def plan_batches(genome_ids_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign distinct ids to request batches, returning ``genome_id, batch_no, request_limit``.

    Batches are numbered from 1 and all but the last are full.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one id")
    batch_index = expr(f"(rank - 1) div {batch_size}")
    ids_in_batch = least(lit(batch_size), col("group_size") - batch_index * batch_size)
    return assign_random_ranks(genome_ids_df, [], "genome_id").select(
        "genome_id",
        (batch_index + 1).alias("batch_no"),
        (ids_in_batch + REQUEST_LIMIT_MARGIN).cast("int").alias("request_limit"),
    )


def answers(lookups_df: DataFrame) -> DataFrame:
    """Return one row per response object, with ``requested_at`` and the nine metadata columns as strings."""
    items = explode(parse_response_items(col("http_status"), col("body"))).alias(
        "answer"
    )
    items_df = lookups_df.select("requested_at", items)
    return unpack_json_objects(items_df, "answer", schemas.METADATA)


def get_failed_requests(lookups_df: DataFrame) -> DataFrame:
    """Return each failed request with its id count and failure reason."""
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .otherwise("invalid_json")
    )
    return lookups_df.filter(~_is_successful()).select(
        "lookup_id",
        "requested_at",
        status,
        array_size("genome_ids").alias("ids"),
        reason.alias("reason"),
    )


def find_unresolved_ids(
    required_ids_df: DataFrame, metadata_df: DataFrame, lookups_df: DataFrame
) -> DataFrame:
    """Return ``genome_id, attempts, reason`` for required ids missing from both the metadata and the responses.

    'not_found' means that a successful response omitted the id, so a retry is unlikely to help.
    The other reasons are 'request_failed' and 'never_asked'. ``required_ids_df`` may contain duplicate ids, as
    records do: this is a single aggregation with no joins, so duplicates are combined before the shuffle.
    """
    requested_df = with_column_evaluated_once(
        lookups_df, "succeeded", _is_successful()
    ).select(explode(array_distinct("genome_ids")).alias("genome_id"), "succeeded")
    all_ids_df = union_batches(
        required_ids_df.select("genome_id", lit(True).alias("wanted")),
        *(
            df.select("genome_id", lit(True).alias("covered"))
            for df in (metadata_df, answers(lookups_df))
        ),
        requested_df,
    )
    any_succeeded = bool_or("succeeded")
    reason = (
        when(any_succeeded, "not_found")
        .when(~any_succeeded, "request_failed")
        .otherwise("never_asked")
    )
    is_unresolved = (count("wanted") > 0) & (count("covered") == 0)
    return (
        all_ids_df.filter(col("genome_id").isNotNull())
        .groupBy("genome_id")
        .agg(
            count("succeeded").alias("attempts"),
            reason.alias("reason"),
            is_unresolved.alias("outstanding"),
        )
        .filter("outstanding")
        .drop("outstanding")
    )


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(200) & is_json(col("body"))
