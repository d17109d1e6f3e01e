"""Fit MIC distributions for each (organism, antibiotic) pair.

Each model depends only on the count per dilution level, so Spark builds those histograms and the cost of
fitting is independent of the number of records.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, when

from micspark.analytics.levels import build_level_histogram, filter_valid_mics
from micspark.analytics.lookups import filter_by_panel
from micspark.domain import RIGHT_CENSORED_SIGNS, LEFT_CENSORED_SIGNS
from micspark.functions.rounding import dilution_level, level_to_mic
from micspark.models import normal
from micspark.models.fitting import apply_fit, packed
from micspark.operators.tally import COPIES, tally, total
from micspark.schemas import DOUBLE, PAIR_KEY, struct

EM_ITERATIONS = 50

# Readings are whole dilutions, so floor the standard deviation at half a dilution.
_MIN_VARIANCE = 0.25
_MAX_NEWTON_ITERATIONS = 200


def fit_censored_mic(records: DataFrame, min_n: int = 10) -> DataFrame:
    """Fit a censored log-normal distribution to each pair's records by maximum likelihood.

    A reading s means a true level in (s - 1, s]; '<' or '<=' means at most s, and '>' or '>=' means
    above s. A pair needs three distinct uncensored levels, or the likelihood may have no maximum.
    """
    sign = col("measurement_sign")
    side = (
        when(sign.isin(*LEFT_CENSORED_SIGNS), -1)
        .when(sign.isin(*RIGHT_CENSORED_SIGNS), 1)
        .otherwise(0)
    )
    is_censored = col("side") != 0
    return (
        tally(
            filter_valid_mics(records),
            *PAIR_KEY,
            dilution_level("mic").alias("level"),
            side.alias("side"),
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(COPIES).alias("n"),
            total(when(is_censored, col(COPIES))).alias("censored"),
            count_if(~is_censored).alias("plain_levels"),
            packed("level", "side", COPIES),
        )
        .filter((col("n") >= min_n) & (col("plain_levels") >= 3))
        .withColumn(
            "fit", apply_fit(_fit_censored_normal, struct(mean=DOUBLE, sd=DOUBLE))
        )
        .select(
            *PAIR_KEY,
            "n",
            "censored",
            level_to_mic("fit.mean").alias("geometric_mean_mic"),
            col("fit.sd").alias("sd_log2"),
        )
    )


def fit_mic_subpopulations(
    records: DataFrame, min_isolates: int = 10, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Fit a two-component (low and high MIC) Gaussian mixture with shared variance to each pair's isolates."""
    fit_schema = struct(low=DOUBLE, high=DOUBLE, high_share=DOUBLE, sd_log2=DOUBLE)
    return (
        _build_level_histograms(records, min_isolates)
        .filter(array_size("bins") > 1)
        .withColumn("fit", apply_fit(partial(_fit_mixture, iterations), fit_schema))
        .select(
            *PAIR_KEY,
            "isolates",
            level_to_mic("fit.low").alias("low_mic"),
            level_to_mic("fit.high").alias("high_mic"),
            "fit.high_share",
            "fit.sd_log2",
        )
    )


def bootstrap_median_mic(
    records: DataFrame,
    panel: DataFrame,
    min_isolates: int = 10,
    resamples: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Compute each panel pair's median level with a 95% percentile bootstrap confidence interval."""
    fit_schema = struct(median_level=DOUBLE, low=DOUBLE, high=DOUBLE)
    return (
        _build_level_histograms(filter_by_panel(records, panel), min_isolates)
        .withColumn(
            "fit", apply_fit(partial(_bootstrap_median, resamples, seed), fit_schema)
        )
        .select(*PAIR_KEY, "isolates", "fit.*")
    )


def _build_level_histograms(records: DataFrame, min_isolates: int) -> DataFrame:
    histograms = (
        build_level_histogram(records)
        .groupBy(*PAIR_KEY)
        .agg(F.sum(COPIES).alias("isolates"), packed("level", COPIES))
    )
    return histograms.filter(col("isolates") >= min_isolates)


def _fit_censored_normal(
    level: np.ndarray, side: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Estimate the mean and sd by Newton's method on (mean / sd, 1 / sd), in which the log-likelihood is concave."""
    weights = count / count.sum()
    sample_mean = weights @ level
    endpoints = np.array([np.where(side > 0, level, level - 1), level]) - sample_mean
    is_unbounded = np.array([side < 0, side > 0])
    bound_signs = np.array([[-1.0], [1.0]])
    # The standardised interval endpoints are linear in the parameters, so their Jacobian is constant.
    jacobian = np.stack([-np.ones_like(endpoints), endpoints], axis=-1)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = jacobian @ params
        bounds = np.where(is_unbounded, bound_signs * np.inf, z)
        log_mass = normal.log_mass(*bounds)
        grad_z = bound_signs * np.exp(normal.log_density(bounds) - log_mass)
        scores = np.einsum("eb,ebp->bp", grad_z, jacobian)
        neg_hessian = (
            np.einsum("eb,ebp,ebq->pq", weights * grad_z * z, jacobian, jacobian)
            + (weights * scores.T) @ scores
        )
        return weights @ log_mass, weights @ scores, neg_hessian

    params = np.array(
        [0.0, 1 / np.sqrt(weights @ (level - sample_mean) ** 2 + _MIN_VARIANCE)]
    )
    log_likelihood, gradient, neg_hessian = evaluate(params)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        step = np.linalg.solve(neg_hessian, gradient)
        while (params + step)[1] <= 0 or (trial := evaluate(params + step))[
            0
        ] < log_likelihood - 1e-12:
            step /= 2
        params += step
        log_likelihood, gradient, neg_hessian = trial
        if np.abs(step).max() < 1e-10 * params[1]:
            break
    return sample_mean + params[0] / params[1], 1 / params[1]


def _fit_mixture(
    iterations: int, level: np.ndarray, count: np.ndarray
) -> tuple[float, ...]:
    """Run expectation-maximisation, starting from two equally weighted components one sd either side of the mean."""
    weights = count / count.sum()
    variance = weights @ (level - weights @ level) ** 2
    means = weights @ level + np.sqrt(variance) * np.array([-1.0, 1.0])
    mixing_weights = np.array([0.5, 0.5])
    for _ in range(iterations):
        log_joint = np.log(mixing_weights)[:, None] - (level - means[:, None]) ** 2 / (
            2 * variance
        )
        responsibilities = weights * np.exp(log_joint - np.logaddexp(*log_joint))
        mixing_weights = responsibilities.sum(axis=1)
        means = responsibilities @ level / mixing_weights
        variance = max(
            (responsibilities * (level - means[:, None]) ** 2).sum(), _MIN_VARIANCE
        )
    # With a shared variance the components cannot swap order, though they may coincide to within rounding error.
    return means.min(), means.max(), mixing_weights[1], np.sqrt(variance)


def _bootstrap_median(
    resamples: int, seed: int, level: np.ndarray, count: np.ndarray
) -> tuple[float, ...]:
    """Return the median and its 95% interval. Resampling with replacement is a multinomial draw over the levels."""
    n = int(count.sum())

    def median(counts: np.ndarray) -> np.ndarray:
        cumulative_counts = counts.cumsum(axis=-1)
        return (
            sum(
                level[(cumulative_counts < rank).sum(axis=-1)]
                for rank in ((n + 1) // 2, n // 2 + 1)
            )
            / 2
        )

    resampled_counts = np.random.default_rng(seed).multinomial(
        n, count / n, size=resamples
    )
    return median(count), *np.quantile(
        median(resampled_counts), [0.025, 0.975], method="inverted_cdf"
    )
