"""Estimate epidemiological cut-off values (ECOFFs), the upper MIC limit of the wild-type population.

Follows Turnidge, Kahlmeter and Kronvall (Clin Microbiol Infect, 2006). A scaled normal CDF is fitted
to the cumulative counts up to each level beyond the first peak. The subset whose fitted size is closest
to its observed size is selected, and the cut-off is the dilution that covers 99% of its fitted
distribution.
"""

from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from micspark.analytics.levels import build_level_histogram, filter_valid_mics
from micspark.analytics.publications import citations
from micspark.functions.rounding import level_to_mic
from micspark.models import normal
from micspark.models.fitting import apply_fit, packed
from micspark.operators.tally import COPIES
from micspark.schemas import DOUBLE, LONG, PAIR_KEY, struct

# A cut-off is tentative unless it is based on at least this many studies and wild-type isolates.
MIN_STUDIES = 5
MIN_WILD_TYPE = 100

# Minimum peak height, clipped to between 5% and 20% of the tallest peak. Lower peaks are treated as noise.
_CLEAR_PEAK_HEIGHT = 20

# Search grid, in dilutions relative to the peak: evaluated levels, candidate means and standard deviations.
_OFFSETS = np.arange(-6, 6)
_MEANS = np.linspace(-2.0, 1.0, 61)
_DEVIATIONS = np.linspace(0.3, 1.5, 25)


def estimate_wild_type_cutoffs(
    records: DataFrame, coverage: float = 0.99, min_isolates: int = 10
) -> DataFrame:
    """Estimate the wild-type distribution, cut-off and non-wild-type share per organism and antibiotic.

    Studies are pooled and isolates are deduplicated across them. A right-censored reading ('> x') counts
    as the next dilution. ``tentative`` flags estimates based on too few studies or isolates. If fewer than
    about 5% of isolates are wild type, the next higher population is misidentified as the wild type.
    """
    censoring_factor = when(col("measurement_sign") == ">", 2).otherwise(1)
    histograms = (
        build_level_histogram(
            records.withColumn(
                "measurement_value", col("measurement_value") * censoring_factor
            )
        )
        .groupBy(*PAIR_KEY)
        .agg(F.sum(COPIES).alias("isolates"), packed("level", COPIES))
        .filter(col("isolates") >= min_isolates)
    )
    studies = (
        citations(filter_valid_mics(records))
        .groupBy(*PAIR_KEY)
        .agg(count_distinct("pmid").alias("studies"))
    )

    curves = normal.cdf((_OFFSETS - _MEANS[:, None, None]) / _DEVIATIONS[:, None])
    fit_fn = partial(_fit_wild_type, curves, NormalDist().inv_cdf(coverage))
    wild_type_count = col("fit.wild_type_isolates")
    return (
        histograms.join(studies, PAIR_KEY, "left")
        .fillna(0, ["studies"])
        .withColumn(
            "fit",
            apply_fit(
                fit_fn,
                struct(mean=DOUBLE, sd=DOUBLE, cutoff=DOUBLE, wild_type_isolates=LONG),
            ),
        )
        .select(
            *PAIR_KEY,
            "isolates",
            "studies",
            level_to_mic("fit.mean").alias("wild_type_mic"),
            col("fit.sd").alias("sd_log2"),
            level_to_mic("fit.cutoff").alias("cutoff_mic"),
            wild_type_count,
            (1 - wild_type_count / col("isolates")).alias("non_wild_type_share"),
            ((col("studies") < MIN_STUDIES) | (wild_type_count < MIN_WILD_TYPE)).alias(
                "tentative"
            ),
        )
    )


def _fit_wild_type(
    curves: np.ndarray, z: float, level: np.ndarray, count: np.ndarray
) -> tuple:
    peak = _find_first_peak(level, count)
    cumulative_counts = (level <= (peak + _OFFSETS)[:, None]) @ count
    candidates = []
    for end in np.flatnonzero(_OFFSETS >= 1) + 1:
        cdfs = curves[..., :end]
        observed = cumulative_counts[:end]
        fitted_sizes = cdfs @ observed / (cdfs**2).sum(axis=-1)
        sse = ((fitted_sizes[..., None] * cdfs - observed) ** 2).sum(axis=-1)
        i, j = np.unravel_index(sse.argmin(), sse.shape)
        candidates.append(
            (abs(fitted_sizes[i, j] - observed[-1]), peak + _MEANS[i], _DEVIATIONS[j])
        )
    _, mean, std_dev = min(candidates)
    cutoff = np.ceil(mean + z * std_dev)
    return mean, std_dev, cutoff, int(count[level <= cutoff].sum())


def _find_first_peak(level: np.ndarray, count: np.ndarray) -> float:
    """Return the level of the smoothed histogram's first clear peak. A later, resistant peak may be taller."""
    height = np.maximum(2 - np.abs(level[:, None] - level), 0) @ count
    is_rising = np.append((np.diff(level) == 1) & (np.diff(height) > 0), False)
    meets_threshold = height >= np.clip(
        _CLEAR_PEAK_HEIGHT, height.max() / 20, height.max() / 5
    )
    return level[np.argmax(~is_rising & meets_threshold)]
