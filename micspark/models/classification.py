"""Suggesting an isolate's pathogen from which drugs it was tested for and its levels on them.

The model is multinomial naive Bayes over (antibiotic, level) readings. It is nothing but counts, so an
isolate's own contribution can be subtracted: each is classified by the model of all the others.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    count,
    count_if,
    exp,
    get,
    inline,
    lit,
    log,
    try_divide,
)

from micspark.analytics.levels import build_isolate_profiles
from micspark.domain import TOTAL, UNKNOWN_ORGANISM
from micspark.operators.joins import broadcast_if_small, collect_small
from micspark.schemas import DOUBLE, ISOLATE_KEY, TEXT, struct
from micspark.scratch import materialize

_SMOOTHING = 0.1
_FEATURE_COLUMNS = ["antibiotic", "level"]
_PREDICTIONS_SCHEMA = struct(
    organism=TEXT, genome_id=TEXT, predicted_organism=TEXT, confidence=DOUBLE
)


def classify_organisms(records: DataFrame) -> DataFrame:
    """Each isolate's ``predicted_organism`` and its posterior probability as ``confidence``.

    Both are null if no other isolate is labelled. Naive Bayes treats related drugs as independent
    evidence, so the confidence ranks suggestions well but overstates them.
    """
    profiles = materialize(build_isolate_profiles(records), "profiles")
    labelled = profiles.filter(col("organism") != UNKNOWN_ORGANISM).groupBy("organism")
    sizes = labelled.agg(
        count("*").alias("isolates"), F.sum(array_size("levels")).alias("readings")
    )
    classes = sorted(collect_small(sizes))
    if not classes:
        return profiles.to(_PREDICTIONS_SCHEMA)

    readings = profiles.select(*ISOLATE_KEY, inline("levels"))
    per_class = array(
        *(count_if(col("organism") == known.organism) for known in classes)
    )
    counts = materialize(
        readings.groupBy(*_FEATURE_COLUMNS).agg(per_class.alias("seen")),
        "reading_counts",
    )
    vocabulary = counts.count()

    def log_posterior(index: int, known: Row) -> Column:
        own = (col("organism") == known.organism).cast("int")
        drugs = count("*")
        evidence = F.sum(log(col("seen")[index] - own + _SMOOTHING))
        normaliser = drugs * log(known.readings - own * drugs + _SMOOTHING * vocabulary)
        # The log of 0 is null, which rules out a class that only the isolate itself belongs to.
        return log(known.isolates - own) + evidence - normaliser

    scored = (
        readings.join(broadcast_if_small(counts), _FEATURE_COLUMNS)
        .groupBy(*ISOLATE_KEY)
        .agg(
            array(*(log_posterior(*entry) for entry in enumerate(classes))).alias(
                "scores"
            )
        )
        .withColumn("best", array_max("scores"))
    )
    names = lit([known.organism for known in classes])
    odds = aggregate(
        array_compact("scores"), lit(0.0), lambda s, score: s + exp(score - col("best"))
    )
    return scored.select(
        *ISOLATE_KEY,
        get(names, array_position("scores", col("best")).cast("int") - 1).alias(
            "predicted_organism"
        ),
        try_divide(lit(1.0), odds).alias("confidence"),
    )


def classification_accuracy(predictions: DataFrame) -> DataFrame:
    """The share of labelled isolates that get their own organism, per organism and in TOTAL."""
    correct = col("predicted_organism").eqNullSafe(col("organism")).cast("int")
    return (
        predictions.filter(col("organism") != UNKNOWN_ORGANISM)
        .withColumn("correct", correct)
        .rollup("organism")
        .agg(count("*").alias("isolates"), avg("correct").alias("held_out_accuracy"))
        .fillna(TOTAL, ["organism"])
    )
