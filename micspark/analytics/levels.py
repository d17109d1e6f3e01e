"""Compute one dilution level per isolate and antibiotic as input to the isolate-level analyses.

The standard reports count records, so a control strain that is tested daily outweighs thousands of
patients. Here each isolate is counted once, at the level of its maximum value, ignoring the measurement sign.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from micspark.analytics.lookups import get_panel_drugs, filter_by_panel
from micspark.domain import MIC_UNIT
from micspark.functions.parsing import is_finite
from micspark.functions.rounding import dilution_level
from micspark.operators.joins import broadcast_if_small
from micspark.operators.projection import with_column_evaluated_once
from micspark.operators.quantiles import quantile, with_cumulative_counts
from micspark.operators.skew import join_lookup
from micspark.operators.tally import tally
from micspark.schemas import ISOLATE_KEY, PAIR_KEY
from micspark.scratch import materialize

MIN_ELEVATED_DILUTIONS = 3


def filter_valid_mics(records: DataFrame) -> DataFrame:
    """Keep records with a genome, an antibiotic and a finite, positive concentration, added as ``mic``."""
    mic_records = records.filter(
        (col("measurement_unit") == MIC_UNIT)
        & col("genome_id").isNotNull()
        & col("antibiotic").isNotNull()
    )
    with_mic = with_column_evaluated_once(mic_records, "mic", col("measurement_value"))
    return with_mic.filter((col("mic") > 0) & is_finite("mic"))


def max_level() -> Column:
    """Return an aggregate expression for the ``level`` of the maximum MIC in ``filter_valid_mics`` output."""
    return dilution_level(F.max("mic")).alias("level")


def build_isolate_profiles(records: DataFrame) -> DataFrame:
    """Return one row per isolate with ``levels``, an array of ``antibiotic, level`` sorted by antibiotic.

    Readings are deduplicated with ``collect_set``, so row size is bounded by drugs times dilutions,
    regardless of how often the isolate was tested.
    """
    reading = struct("antibiotic", dilution_level("mic").alias("level")).alias(
        "reading"
    )
    return (
        filter_valid_mics(records)
        .select(*ISOLATE_KEY, reading)
        .groupBy(*ISOLATE_KEY)
        .agg(sort_array(collect_set("reading")).alias("readings"))
        .select(*ISOLATE_KEY, last_per_key("readings", "antibiotic").alias("levels"))
    )


def last_per_key(sorted_structs: str, field: str) -> Column:
    """Deduplicate a sorted struct array, keeping the last of each run of entries with the same ``field``."""
    return F.filter(
        sorted_structs,
        lambda entry, i: ~entry[field].eqNullSafe(get(sorted_structs, i + 1)[field]),
    )


def get_isolate_levels(records: DataFrame) -> DataFrame:
    """Return the maximum ``level`` for each isolate and antibiotic."""
    return (
        filter_valid_mics(records).groupBy(*ISOLATE_KEY, "antibiotic").agg(max_level())
    )


def build_level_histogram(records: DataFrame) -> DataFrame:
    """Count isolates by organism, antibiotic and ``level``."""
    return tally(get_isolate_levels(records), *PAIR_KEY, "level")


def build_panel_profiles(records: DataFrame, panel: DataFrame) -> DataFrame:
    """Build a ``profile``, in drug order, for each isolate with a level for all of its organism's panel drugs."""
    return (
        build_isolate_profiles(filter_by_panel(records, panel))
        .join(broadcast_if_small(get_panel_drugs(panel)), "organism")
        .filter(array_size("levels") == array_size("drugs"))
        .select(*ISOLATE_KEY, col("levels.level").alias("profile"))
    )


def with_elevated_drugs(
    profiles: DataFrame, min_dilutions: int = MIN_ELEVATED_DILUTIONS
) -> DataFrame:
    """Add ``elevated``, a sorted array of drugs with elevated levels, to ``build_isolate_profiles`` output.

    A level is elevated if it is at least ``min_dilutions`` above the lower quartile for its organism
    and antibiotic. This is a statistical flag, not a clinical resistance call.
    """
    profiles = materialize(profiles, "profiles")
    histogram = tally(profiles.select("organism", inline("levels")), *PAIR_KEY, "level")
    thresholds = (
        with_cumulative_counts(histogram, PAIR_KEY, "level")
        .groupBy(*PAIR_KEY)
        .agg(
            (quantile("level", 1, 4) + min_dilutions).alias("threshold"),
            F.max("level").alias("highest"),
        )
        .filter(col("highest") >= col("threshold"))
        .groupBy("organism")
        .agg(
            map_from_entries(collect_list(struct("antibiotic", "threshold"))).alias(
                "thresholds"
            )
        )
    )
    elevated = F.filter(
        "levels",
        lambda entry: entry["level"]
        >= try_element_at("thresholds", entry["antibiotic"]),
    )
    return (
        join_lookup(profiles, thresholds, ["organism"], "left")
        .withColumn("elevated", elevated["antibiotic"])
        .drop("thresholds")
    )
