"""Sample or limit the fact table so that the dashboard loads quickly."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, sequence

from micspark.operators.joins import broadcast_if_small
from micspark.operators.ranking import get_top_n_per_group, assign_random_ranks
from micspark.operators.skew import HOT_KEY_ROWS, join_skewed
from micspark.operators.tally import COPIES, row_count
from micspark.schemas import ISOLATE_KEY
from micspark.scratch import materialize

COLD_START_RECORDS = 5_000


def limit_per_taxon(
    records: DataFrame, pathogens: DataFrame, limit: int = COLD_START_RECORDS
) -> DataFrame:
    """Return each pathogen's first ``limit`` records by ``genome_id`` and then all other columns, nulls last.

    This is not a random sample, and it may include only some of an isolate's records. Qualifying genomes
    are found from ``taxon_id`` and ``genome_id`` alone, and only their records are compared on all columns.
    """
    if limit < 1:
        raise ValueError("The limit must be at least one record per pathogen")
    pathogen_records = records.join(
        broadcast_if_small(pathogens), "taxon_id", "left_semi"
    )
    quotas = get_top_n_per_group(
        pathogen_records, ["taxon_id"], ["genome_id"], lit(limit)
    ).toDF("taxon", "genome", "places")
    quotas = broadcast_if_small(materialize(quotas, "leading_genomes"))
    join_condition = (col("taxon_id") == col("taxon")) & col("genome_id").eqNullSafe(
        col("genome")
    )

    keys = ["taxon_id", "genome_id", "places"]
    sort_cols = [name for name in records.columns if name not in keys]
    top_records = get_top_n_per_group(
        records.join(quotas, join_condition), keys, sort_cols, col("places")
    )
    return top_records.withColumn("copy", explode(sequence(lit(1), COPIES))).select(
        *records.columns
    )


def sample_isolates(records: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Return every isolate with its ``records`` count and a ``sampled`` flag, stratifying by organism.

    Exactly ``ceil(share * n)`` of an organism's n isolates are sampled uniformly at random. The sample
    depends only on the seed and the isolates.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    with_genome = records.filter(col("genome_id").isNotNull())
    isolates = materialize(
        with_genome.groupBy(*ISOLATE_KEY).agg(row_count(records).alias("records")),
        "isolates",
    )
    # Use Decimal because in floating point 7% of 100 is slightly above 7, so its ceiling would be 8.
    sample_size = ceil(col("group_size") * lit(Decimal(str(share))))
    ranked = assign_random_ranks(isolates, ["organism"], "genome_id", seed)
    return ranked.select(
        *ISOLATE_KEY, "records", (col("rank") <= sample_size).alias("sampled")
    )


def get_sampled_records(
    records: DataFrame, sample_flags: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return all records for the isolates selected by ``sample_isolates``."""
    return join_skewed(
        records,
        sample_flags.filter("sampled").select(*ISOLATE_KEY),
        ISOLATE_KEY,
        "left_semi",
        hot_rows,
    )
