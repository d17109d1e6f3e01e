"""Predict the probability of an elevated MIC from an isolate's origin, before any testing.

The model is a stagewise logistic regression. It starts from the baseline log odds of each organism and
antibiotic, then adds a regularised Newton step on the residuals for each factor in turn. Training uses counts
aggregated by factor combination, with one model per fold of isolates, trained only on the other folds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    rint,
    tanh,
    try_divide,
    when,
)

from micspark.analytics.enrichment import get_latest_metadata
from micspark.analytics.levels import build_isolate_profiles, with_elevated_drugs
from micspark.analytics.lookups import filter_by_panel
from micspark.models.fitting import FOLDS, assign_isolate_fold
from micspark.operators.quantiles import with_pairwise_wins
from micspark.operators.skew import join_lookup
from micspark.operators.tally import COPIES, tally, total
from micspark.schemas import COUNTRY, ISOLATE_KEY, PAIR_KEY
from micspark.scratch import materialize

_ORIGIN_COLUMNS = [COUNTRY, "host_group"]
_FACTORS = ([COUNTRY], ["host_group"], [COUNTRY, "organism"])

# The ridge penalty on each effect, in units of binomial information (equivalent to about 50 isolates).
_PENALTY = 10.0


def predict_elevated(
    records: DataFrame, genomes: DataFrame, panel: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Return the ``elevated`` label and its out-of-fold ``probability`` for each measured level of a panel pair.

    ``baseline`` is the out-of-fold probability using only the organism and antibiotic.
    """
    isolates = (
        with_elevated_drugs(build_isolate_profiles(filter_by_panel(records, panel)))
        .join(get_latest_metadata(genomes, *_ORIGIN_COLUMNS), "genome_id", "left")
        .fillna("", _ORIGIN_COLUMNS)
        .withColumn("antibiotic", explode("levels.antibiotic"))
    )
    label = array_contains("elevated", col("antibiotic")).alias("elevated")
    fold = assign_isolate_fold(folds).alias("fold")
    tests = materialize(
        isolates.select(*ISOLATE_KEY, "antibiotic", *_ORIGIN_COLUMNS, fold, label),
        "labelled_tests",
    )
    return join_lookup(
        tests, _fit_folds(tests, folds), ["fold", *PAIR_KEY, *_ORIGIN_COLUMNS]
    ).select(*ISOLATE_KEY, "antibiotic", "elevated", "probability", "baseline")


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC and Brier score for the 'model' and 'baseline' predictors."""
    scored = predictions.select(
        "elevated", col("probability").alias("model"), "baseline"
    ).unpivot("elevated", ["model", "baseline"], "predictor", "probability")
    histogram = scored.groupBy(
        "predictor", rint(col("probability") * 10_000).alias("score")
    ).agg(
        count_if("elevated").alias("high"),
        count_if(~col("elevated")).alias("low"),
        F.sum((col("probability") - col("elevated").cast("int")) ** 2).alias(
            "squared_error"
        ),
    )
    test_count = F.sum("high") + F.sum("low")
    return (
        with_pairwise_wins(histogram, ["predictor"], "score", "high", "low")
        .groupBy("predictor")
        .agg(
            test_count.alias("tests"),
            try_divide(
                F.sum("wins"), F.sum("high").cast("double") * F.sum("low")
            ).alias("roc_auc"),
            (F.sum("squared_error") / test_count).alias("brier_score"),
        )
    )


def _fit_folds(tests: DataFrame, folds: int) -> DataFrame:
    """Return probabilities for each fold and factor combination, trained on the other folds."""
    train_count = when(col("source_fold") != col("fold"), col(COPIES))
    strata = (
        tally(
            tests,
            col("fold").alias("source_fold"),
            *PAIR_KEY,
            *_ORIGIN_COLUMNS,
            "elevated",
        )
        .withColumn("fold", explode(lit(list(range(folds)))))
        .groupBy("fold", *PAIR_KEY, *_ORIGIN_COLUMNS)
        .agg(
            total(train_count).alias("n"),
            total(when(col("elevated"), train_count)).alias("high"),
        )
    )
    n, positives = col("n"), col("high")
    by_pair = Window.partitionBy("fold", *PAIR_KEY)
    strata = strata.withColumn(
        "log_odds",
        log(
            (F.sum(positives).over(by_pair) + 1)
            / (F.sum(n - positives).over(by_pair) + 1)
        ),
    )
    strata = strata.withColumn("baseline", _probability())
    for factor in _FACTORS:
        by_factor = Window.partitionBy("fold", *factor)
        p = _probability()
        effect = F.sum(positives - n * p).over(by_factor) / (
            F.sum(n * p * (1 - p)).over(by_factor) + _PENALTY
        )
        strata = strata.withColumn("log_odds", col("log_odds") + _damp_step(effect))
    return strata.select(
        "fold",
        *PAIR_KEY,
        *_ORIGIN_COLUMNS,
        _probability().alias("probability"),
        "baseline",
    )


def _probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _damp_step(step: Column) -> Column:
    """Soft-clip a Newton step to a magnitude of 3 to limit overshooting at very low odds."""
    return 3 * tanh(step / 3)
