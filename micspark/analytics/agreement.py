"""Agreement of an isolate's MIC measurements with predictions, across methods, and over time.

Two results agree if they are within one doubling dilution, the usual tolerance of the test.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from micspark.analytics.levels import max_level, last_per_key, filter_valid_mics
from micspark.domain import LAB_EVIDENCE, PREDICTED_EVIDENCE
from micspark.functions.dates import iso_instant
from micspark.functions.rounding import dilution_level
from micspark.operators.skew import HOT_KEY_ROWS, hot_keys
from micspark.operators.tally import COPIES, tally, total
from micspark.operators.timeline import with_adjacent_events
from micspark.schemas import ISOLATE_KEY, PAIR_KEY


def compare_lab_to_predicted(all_records: DataFrame) -> DataFrame:
    """Compare predicted and laboratory MIC levels per organism-antibiotic pair.

    ``all_records`` must be cleaned but not filtered by evidence type.
    """
    lab_level, predicted_level = (
        dilution_level(F.max(when(col("evidence") == evidence, col("mic"))))
        for evidence in (LAB_EVIDENCE, PREDICTED_EVIDENCE)
    )
    difference = col("difference")
    return (
        filter_valid_mics(
            all_records.filter(col("evidence").isin(LAB_EVIDENCE, PREDICTED_EVIDENCE))
        )
        .groupBy(*ISOLATE_KEY, "antibiotic")
        .agg((predicted_level - lab_level).alias("difference"))
        .filter(difference.isNotNull())
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("isolates"),
            count_if(F.abs(difference) <= 1).alias("within_one"),
            count_if(difference > 1).alias("predicted_higher"),
            count_if(difference < -1).alias("predicted_lower"),
            avg(difference).alias("mean_difference"),
        )
    )


def typing_method_agreement(records: DataFrame) -> DataFrame:
    """Compare MIC levels for each pair of typing methods that measured the same isolate and drug.

    Identical outcomes, such as 'agar 2, broth 3', are pre-aggregated, so method pairs are generated once per
    distinct outcome instead of once per isolate.
    """
    result = struct(
        col("laboratory_typing_method").alias("method"),
        dilution_level("mic").alias("level"),
    )
    outcomes = (
        filter_valid_mics(records.filter(col("laboratory_typing_method").isNotNull()))
        .groupBy(*ISOLATE_KEY, "antibiotic")
        .agg(sort_array(collect_set(result)).alias("results"))
        .filter(array_size("results") > 1)
        .select(last_per_key("results", "method").alias("outcome"))
    )
    remaining_results = F.slice("outcome", col("index") + 2, array_size("outcome"))
    difference = col("b.level") - col("a.level")
    return (
        tally(outcomes, "outcome")
        .select("*", posexplode("outcome").alias("index", "a"))
        .withColumn("b", explode(remaining_results))
        .groupBy(col("a.method").alias("method_a"), col("b.method").alias("method_b"))
        .agg(
            F.sum(COPIES).alias("comparisons"),
            total(when(F.abs(difference) <= 1, col(COPIES))).alias("within_one"),
            (F.sum(difference * col(COPIES)) / F.sum(COPIES)).alias("mean_difference"),
        )
    )


def retest_discrepancies(
    records: DataFrame, min_steps: int = 2, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return readings at least ``min_steps`` dilutions from the previous reading for the same genome and drug.

    Only records with a complete, valid insertion timestamp can be ordered. These ISO strings sort
    chronologically, and their first 13 characters identify the hour.
    """
    series_keys = ["genome_id", "antibiotic"]
    timestamped_records = records.filter(iso_instant(col("date_inserted")).isNotNull())
    readings = (
        filter_valid_mics(timestamped_records)
        .groupBy(*series_keys, "date_inserted")
        .agg(max_level())
    )
    hour_bucket = substring("date_inserted", 1, 13)
    hot_genomes = hot_keys(records, ["genome_id"], hot_rows)
    return (
        with_adjacent_events(
            readings, series_keys, "date_inserted", ["level"], hour_bucket, hot_genomes
        )
        .filter(F.abs(col("level") - col("previous.level")) >= min_steps)
        .select(
            *series_keys,
            "date_inserted",
            "level",
            col("previous.date_inserted").alias("previous_date"),
            col("previous.level").alias("previous_level"),
        )
    )
