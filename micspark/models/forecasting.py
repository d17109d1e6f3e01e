"""Forecast yearly record volume to detect declines in surveillance.

Counts use damped-trend exponential smoothing (Gardner and McKenzie, 1985) on the square-root scale, which
stabilises the variance and keeps zero-count years from being outliers. Smoothing weights are chosen to minimise
one-step-ahead error. Yearly volumes often resemble a random walk, where the naive forecast (repeating the last
year) is optimal, so the smoothed forecast is used only if it significantly outperformed it in earlier years.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from micspark.domain import REPORT_YEARS
from micspark.models.fitting import apply_fit, packed
from micspark.operators.tally import COPIES, tally
from micspark.schemas import DOUBLE, INT, LONG, struct

_LEVEL_WEIGHTS, _TREND_WEIGHTS = (
    grid.ravel() for grid in np.meshgrid([1.0, 0.8, 0.6, 0.4], [0.0, 0.2, 0.5])
)
_DAMPING = 0.9

# Errors grow with volume, so past errors are down-weighted by this decay factor each year. That leaves about
# ten degrees of freedom; the interval width is the corresponding 95% critical value of Student's t.
_MEMORY = 0.85
_INTERVAL_WIDTH = 2.23

# Standard deviation of the square root of a Poisson count, used as a lower bound on forecast uncertainty.
_COUNTING_NOISE = 0.5

# A shorter history has too few residuals to estimate forecast uncertainty.
_MIN_HISTORY_YEARS = 3

_FORECAST_SCHEMA = struct(
    years_observed=INT,
    last_year_records=LONG,
    forecast_records=DOUBLE,
    low=DOUBLE,
    high=DOUBLE,
    backtest_mae=DOUBLE,
    naive_mae=DOUBLE,
    falling_off=BooleanType(),
)


def forecast_record_volume(
    records: DataFrame, years: tuple[int, int] = REPORT_YEARS
) -> DataFrame:
    """Forecast each organism's record count for the year after ``years``. All input years must be complete.

    ``low`` and ``high`` bound a nominal 95% prediction interval, with about 90% coverage for a noisy,
    fast-growing series. ``backtest_mae`` is the mean absolute error of rolling one-step-ahead forecasts, and
    ``naive_mae`` is that of repeating the previous year. ``falling_off`` is true if the last year had no records
    or fell below its prediction interval. Years without records count as zero.
    """
    yearly_counts = tally(
        records.filter(col("year_inserted").between(*years)),
        "organism",
        "year_inserted",
    )
    return (
        yearly_counts.groupBy("organism")
        .agg(packed("year_inserted", COPIES))
        .withColumn(
            "fit",
            apply_fit(partial(_forecast_and_backtest, years[1]), _FORECAST_SCHEMA),
        )
        .select("organism", lit(years[1] + 1).alias("forecast_year"), "fit.*")
    )


def _forecast_and_backtest(
    last_year: int, year: np.ndarray, count: np.ndarray
) -> tuple:
    series = np.bincount(
        (year - year[0]).astype(int), count, minlength=last_year - int(year[0]) + 1
    )
    history_stats = (len(series), int(series[-1]))
    forecasts = _compute_rolling_forecasts(series)
    if len(series) <= _MIN_HISTORY_YEARS:
        return (
            *history_stats,
            forecasts[-1, 0],
            None,
            None,
            None,
            None,
            bool(series[-1] == 0),
        )

    errors = np.abs(
        forecasts[_MIN_HISTORY_YEARS - 1 : -1, 0] - series[_MIN_HISTORY_YEARS:]
    )
    naive_errors = np.abs(np.diff(series)[_MIN_HISTORY_YEARS - 1 :])
    falling_off = bool(series[-1] == 0 or series[-1] < forecasts[-2, 1])
    return (
        *history_stats,
        *forecasts[-1],
        errors.mean(),
        naive_errors.mean(),
        falling_off,
    )


def _compute_rolling_forecasts(series: np.ndarray) -> np.ndarray:
    """Return a matrix whose row i is (forecast, low, high) for year i + 1, using only data through year i."""
    smoothed, margins = np.array(
        [_fit_exponential_smoothing(series[: year + 1]) for year in range(len(series))]
    ).T
    gains = np.abs(np.diff(series)) - np.abs(smoothed[:-1].round() - series[1:])
    use_smoothed = [_is_significant(gains[:year]) for year in range(len(series))]
    forecasts = np.where(use_smoothed, smoothed, series)
    sqrt_forecasts = np.sqrt(forecasts)
    return np.column_stack(
        [
            forecasts,
            np.maximum(sqrt_forecasts - margins, 0) ** 2,
            (sqrt_forecasts + margins) ** 2,
        ]
    )


def _is_significant(gains: np.ndarray) -> bool:
    """Test whether the mean accuracy gain is significantly positive (Diebold and Mariano, 1995)."""
    if len(gains) < _MIN_HISTORY_YEARS:
        return False
    # Approximate the 97.5th percentile of Student's t; valid for two or more degrees of freedom.
    dof = len(gains) - 1
    critical_value = 1.96 + 2.3 / dof + 4.7 / dof**2
    return gains.mean() > critical_value * gains.std(ddof=1) / np.sqrt(len(gains))


def _fit_exponential_smoothing(series: np.ndarray) -> tuple[float, float]:
    """Return the next forecast and its square-root-scale margin of error, using a vectorised grid search."""
    sqrt_series = np.sqrt(series)
    level = np.full(len(_LEVEL_WEIGHTS), sqrt_series[0])
    trend, sse, weighted_sse = np.zeros((3, len(level)))
    for observed in sqrt_series[1:]:
        trend *= _DAMPING
        error = observed - level - trend
        level += trend + _LEVEL_WEIGHTS * error
        trend += _LEVEL_WEIGHTS * _TREND_WEIGHTS * error
        sse += error**2
        weighted_sse = _MEMORY * weighted_sse + error**2
    best_idx = sse.argmin()
    effective_years = (_MEMORY ** np.arange(max(len(series) - 1, 1))).sum()
    margin = _INTERVAL_WIDTH * max(
        np.sqrt(weighted_sse[best_idx] / effective_years), _COUNTING_NOISE
    )
    return max(level[best_idx] + _DAMPING * trend[best_idx], 0) ** 2, margin
