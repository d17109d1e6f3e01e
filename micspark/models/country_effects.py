"""Compare MICs across countries, adjusting for the organisms and antibiotics tested.

Each level is modelled as an (organism, antibiotic) pair effect plus a country effect, fitted by least
squares with a ridge penalty on the country effects. Eliminating the pair effects leaves one equation per
country, solved by the conjugate gradient method from the count and sum of each (pair, country) cell.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline

from micspark.analytics.enrichment import get_latest_metadata
from micspark.analytics.levels import build_isolate_profiles
from micspark.functions.rounding import level_to_mic
from micspark.operators.joins import collect_small
from micspark.schemas import COUNTRY, PAIR_KEY
from micspark.scratch import materialize

_MAX_COUNTRIES = 2_000_000


def estimate_country_adjusted_mic(
    records: DataFrame, genomes: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate each country's ``crude_mic`` and ``adjusted_fold``; a fold above 1 means higher MICs on the same tests.

    Each solver iteration is a Spark job over the cells. Only per-country values stay on the driver between iterations.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    cells = materialize(_aggregate_cells(records, genomes), "country_cells")
    rows = sorted(collect_small(_aggregate_by_country(cells), _MAX_COUNTRIES))
    countries = pa.array([row[COUNTRY] for row in rows], pa.string())
    observations, mean_level, residual_sums = (
        np.array([row[1:] for row in rows], dtype=float).reshape(-1, 3).T
    )

    diagonal = observations + penalty
    effects = _solve_conjugate_gradient(
        lambda x: diagonal * x - _sum_pair_means_by_country(cells, countries, x),
        residual_sums,
        diagonal,
    )
    # Re-centre the effects: they should sum to zero, and rounding errors are not damped in that one direction.
    effects -= effects.sum() / max(len(effects), 1)

    estimates = pa.table(
        {
            COUNTRY: countries,
            "observations": observations,
            "level": mean_level,
            "effect": effects,
        }
    )
    return records.sparkSession.createDataFrame(estimates).select(
        COUNTRY,
        col("observations").cast("long"),
        level_to_mic("level").alias("crude_mic"),
        level_to_mic("effect").alias("adjusted_fold"),
    )


def _aggregate_cells(records: DataFrame, genomes: DataFrame) -> DataFrame:
    """Compute the isolate count ``n`` and mean ``level`` per organism, antibiotic and country."""
    genome_countries = get_latest_metadata(genomes, COUNTRY).filter(
        col(COUNTRY).isNotNull()
    )
    return (
        build_isolate_profiles(records)
        .join(genome_countries, "genome_id")
        .select("organism", COUNTRY, inline("levels"))
        .groupBy(*PAIR_KEY, COUNTRY)
        .agg(count("*").alias("n"), avg("level").alias("level"))
    )


def _aggregate_by_country(cells: DataFrame) -> DataFrame:
    """Compute each country's observation count, mean level and sum of residuals from the pair means."""
    return (
        cells.withColumn("pair_level", _weighted_pair_mean("level"))
        .groupBy(COUNTRY)
        .agg(
            F.sum("n").alias("observations"),
            (F.sum(col("n") * col("level")) / F.sum("n")).alias("mean_level"),
            F.sum(col("n") * (col("level") - col("pair_level"))).alias("excess"),
        )
    )


def _weighted_pair_mean(value_column: str) -> Column:
    pair_window = Window.partitionBy(*PAIR_KEY)
    return F.sum(col("n") * col(value_column)).over(pair_window) / F.sum("n").over(
        pair_window
    )


def _sum_pair_means_by_country(
    cells: DataFrame, countries: pa.Array, values: np.ndarray
) -> np.ndarray:
    """Average the per-country ``values`` within each pair, then sum those means by country, both weighted by ``n``."""
    values_df = cells.sparkSession.createDataFrame(
        pa.table({COUNTRY: countries, "value": values})
    )
    country_sums = (
        cells.join(values_df, COUNTRY)
        .withColumn("mean", _weighted_pair_mean("value"))
        .groupBy(COUNTRY)
        .agg(F.sum(col("n") * col("mean")))
    )
    return np.array(
        [total for _, total in sorted(collect_small(country_sums, len(countries)))]
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, preconditioned by ``diagonal``."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    error = residual @ direction
    tolerance = 1e-26 * max(error, 1.0)
    for _ in range(10 * len(rhs) + 100):
        if error <= tolerance:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
    raise ArithmeticError("The country effects did not converge")
