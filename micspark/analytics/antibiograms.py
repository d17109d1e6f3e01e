"""Cross-drug MIC analyses: isolate profiles, drug correlations, frequent drug sets and isolate similarity."""

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    transform,
)

from micspark.analytics.levels import (
    build_isolate_profiles,
    build_panel_profiles,
    with_elevated_drugs,
)
from micspark.operators.joins import collect_small
from micspark.operators.moments import compute_co_moments, correlation
from micspark.operators.neighbors import TILE_SIZE, find_nearest_neighbors
from micspark.operators.projection import union_batches
from micspark.operators.skew import join_lookup
from micspark.operators.tally import COPIES, tally
from micspark.schemas import DOUBLE, INT, ISOLATE_KEY, LONG, PAIR_KEY, TEXT, struct
from micspark.scratch import materialize
from micspark.session import run_concurrently
from micspark.sources.tables import create_empty_df

_DRUG_SETS_SCHEMA = struct(
    organism=TEXT, antibiotics=TEXT, set_size=INT, isolates=LONG, support=DOUBLE
)


def isolate_antibiograms(records: DataFrame) -> DataFrame:
    """Return each isolate's drug count, elevated drug count and profile, such as 'amikacin=2;colistin=-1'."""
    entries = transform(
        "levels", lambda entry: concat_ws("=", entry["antibiotic"], entry["level"])
    )
    return with_elevated_drugs(build_isolate_profiles(records)).select(
        *ISOLATE_KEY,
        array_size("levels").cast("long").alias("drugs"),
        array_size("elevated").cast("long").alias("elevated_drugs"),
        array_join(entries, ";").alias("profile"),
    )


def drug_mic_correlation(records: DataFrame, min_isolates: int = 10) -> DataFrame:
    """Compute pairwise correlations of antibiotic MIC levels per organism, over isolates that have both levels."""
    # Heavily tested strains accumulate rare drug misspellings, which cannot reach min_isolates and only widen profiles.
    frequent_pairs = tally(records, *PAIR_KEY).filter(col(COPIES) >= min_isolates)
    profiles = build_isolate_profiles(
        join_lookup(records, frequent_pairs, PAIR_KEY, "left_semi")
    )
    moments = compute_co_moments(
        profiles, ["organism"], col("levels.antibiotic"), col("levels.level")
    )
    return moments.filter((col("a") != col("b")) & (col("n") >= min_isolates)).select(
        "organism",
        col("a").alias("antibiotic_a"),
        col("b").alias("antibiotic_b"),
        col("n").alias("isolates"),
        correlation().alias("correlation"),
    )


def find_frequent_elevated_drug_sets(
    records: DataFrame, min_support: float = 0.05, min_isolates: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more drugs that are elevated together in an organism's isolates.

    The support threshold depends on the organism, so Spark's parallel FP-growth runs once per organism.
    """
    spark = records.sparkSession
    baskets = materialize(
        with_elevated_drugs(build_isolate_profiles(records)).select(
            "organism", "elevated"
        ),
        "baskets",
    )
    is_candidate = array_size("elevated") >= 2
    organism_counts = baskets.groupBy("organism").agg(
        count("*").alias("isolates"), count_if(is_candidate).alias("candidates")
    )

    def min_count(group: Row) -> int:
        return max(
            1, min_isolates, math.ceil(Fraction(str(min_support)) * group.isolates)
        )

    def mine_itemsets(group: Row) -> DataFrame:
        # Subtract 0.5 from the count so that floating-point rounding cannot shift the threshold.
        fp_growth = FPGrowth(
            itemsCol="elevated", minSupport=(min_count(group) - 0.5) / group.candidates
        )
        itemsets = fp_growth.fit(
            baskets.filter((col("organism") == group.organism) & is_candidate)
        ).freqItemsets
        return itemsets.filter(array_size("items") >= 2).select(
            lit(group.organism).alias("organism"),
            array_join(sort_array("items"), ";").alias("antibiotics"),
            array_size("items").alias("set_size"),
            col("freq").alias("isolates"),
            (col("freq") / group.isolates).alias("support"),
        )

    jobs = {
        g.organism: partial(mine_itemsets, g)
        for g in collect_small(organism_counts)
        if g.candidates >= min_count(g)
    }
    return union_batches(
        create_empty_df(spark, _DRUG_SETS_SCHEMA),
        *run_concurrently(spark, jobs).values(),
    )


def find_similar_isolates(
    records: DataFrame, panel: DataFrame, k: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the ``k`` nearest same-organism neighbors of each isolate with a full panel, by L1 distance in dilutions."""
    points = build_panel_profiles(records, panel).toDF("group", "id", "vector")
    return find_nearest_neighbors(points, k, tile_size).toDF(
        *ISOLATE_KEY, "rank", "neighbor_id", "distance"
    )
