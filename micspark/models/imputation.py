"""Impute an isolate's MIC level for a drug from its levels for other drugs.

Each organism's levels are modelled as multivariate normal, so the estimate is the conditional mean given
the drugs the isolate was tested for. Isolates are split into folds, and each fold is scored by a model
trained on the others. A measured level is excluded from its own estimate, so errors on measured cells
are free of target leakage.

Any drug can be a predictor. A model stores sparse moments for drug pairs that were tested together; dense
matrices cover only the panel and an individual isolate's other drugs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    var_pop,
)
from pyspark.sql.pandas.types import to_arrow_schema

from micspark.analytics.levels import build_isolate_profiles
from micspark.analytics.lookups import get_panel_drugs
from micspark.models.fitting import FOLDS, assign_isolate_fold
from micspark.operators.joins import collect_small
from micspark.operators.moments import SUM_COLUMNS, compute_co_moments
from micspark.schemas import DOUBLE, INT, PAIR_KEY, TEXT, struct
from micspark.scratch import materialize
from micspark.session import get_shuffle_partitions

_ISOLATES_PER_TASK = 50_000
_MATRIX_ENTRIES_PER_BATCH = 2_000_000

# A correlation estimated from n isolates is scaled by n / (n + _SHRINKAGE).
_SHRINKAGE = 10

# Correlations from different subsets of isolates may not form a positive definite matrix. Clipping the
# eigenvalues to this floor makes it invertible and accounts for measurement noise.
_EIGENVALUE_FLOOR = 0.2

_ESTIMATES_SCHEMA = struct(
    organism=TEXT, genome_id=TEXT, antibiotic=TEXT, level=INT, estimate=DOUBLE
)


def impute_levels(
    records: DataFrame, panel: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Return the measured ``level``, if any, and an ``estimate`` per isolate and panel drug of its organism."""
    target_drugs = {
        row.organism: row.drugs for row in collect_small(get_panel_drugs(panel))
    }
    profiles = build_isolate_profiles(
        records.where(col("organism").isin(list(target_drugs)))
    ).select(
        "organism",
        "genome_id",
        assign_isolate_fold(folds).alias("fold"),
        "levels.antibiotic",
        "levels.level",
    )
    profiles = materialize(profiles, "profiles")
    num_buckets = profiles.count() // (folds * _ISOLATES_PER_TASK) + 1

    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    models = (
        compute_co_moments(
            profiles, ["organism", "fold"], col("antibiotic"), col("level")
        )
        .select(
            col("organism").alias("of_organism"),
            explode(other_folds).alias("for_fold"),
            "a",
            "b",
            *SUM_COLUMNS,
        )
        .groupBy("of_organism", "for_fold", "a", "b")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
        .withColumn("for_part", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    isolates = profiles.withColumn("part", pmod(F.hash("genome_id"), lit(num_buckets)))

    def impute_group(group: pa.Table, moments: pa.Table) -> pa.Table:
        if not len(group):
            return to_arrow_schema(_ESTIMATES_SCHEMA).empty_table()
        return _estimate_panel(
            group, moments, target_drugs[group["organism"][0].as_py()]
        )

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return df.repartition(
            get_shuffle_partitions(records.sparkSession), *keys
        ).groupBy(*keys)

    return (
        repartition_and_group(isolates, "organism", "fold", "part")
        .cogroup(repartition_and_group(models, "of_organism", "for_fold", "for_part"))
        .applyInArrow(impute_group, _ESTIMATES_SCHEMA)
    )


def imputation_error(estimates: DataFrame) -> DataFrame:
    """Compute the RMSE on measured cells for the model and for a baseline that predicts each pair's mean."""
    measured = estimates.where(col("level").isNotNull())
    pair_stats = measured.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n"),
        F.sum((col("estimate") - col("level")) ** 2).alias("squared_error"),
        var_pop("level").alias("variance"),
    )
    return pair_stats.agg(
        coalesce(F.sum("n"), lit(0)).alias("measured_cells"),
        sqrt(F.sum("squared_error") / F.sum("n")).alias("held_out_rmse"),
        sqrt(F.sum(col("variance") * col("n")) / F.sum("n")).alias("baseline_rmse"),
    )


class _ImputationModel:
    """Per-drug means and standard deviations, with pairwise correlations that default to zero for unseen pairs."""

    def __init__(self, moments: pa.Table, drugs: pa.Array):
        a, b = (
            pc.index_in(moments[column], drugs).to_numpy().astype(np.int64)
            for column in "ab"
        )
        n, sum_a, sum_b, sum_aa, sum_bb, sum_ab = (
            moments[name].to_numpy().astype(float) for name in SUM_COLUMNS
        )
        counts, level_sums = (
            np.bincount(a[a == b], sums[a == b], len(drugs)) for sums in (n, sum_a)
        )
        self.mean = np.where(
            counts > 0,
            level_sums / np.maximum(counts, 1),
            level_sums.sum() / max(counts.sum(), 1),
        )

        mean_a, mean_b = self.mean[a], self.mean[b]
        squares_a = np.maximum(sum_aa - 2 * sum_a * mean_a + n * mean_a**2, 1e-6)
        squares_b = np.maximum(sum_bb - 2 * sum_b * mean_b + n * mean_b**2, 1e-6)
        products = sum_ab - sum_a * mean_b - sum_b * mean_a + n * mean_a * mean_b
        self.deviation = np.sqrt(
            (np.bincount(a[a == b], squares_a[a == b], len(drugs)) + 1) / (counts + 1)
        )

        pair_keys = np.append(_encode_pairs(a, b), np.iinfo(np.int64).max)
        order = pair_keys.argsort()
        self._pairs = pair_keys[order]
        self._correlations = np.append(
            products / np.sqrt(squares_a * squares_b) * n / (n + _SHRINKAGE), 0
        )[order]

    def correlations(self, drugs: np.ndarray) -> np.ndarray:
        """Return an invertible correlation matrix for each row of drug indices."""
        pair_keys = _encode_pairs(drugs[:, :, None], drugs[:, None, :])
        positions = self._pairs.searchsorted(pair_keys)
        pairwise = np.where(
            self._pairs[positions] == pair_keys, self._correlations[positions], 0
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.where(np.eye(drugs.shape[1], dtype=bool), 1, pairwise)
        )
        return (
            eigenvectors * np.maximum(eigenvalues, _EIGENVALUE_FLOOR)[:, None, :]
        ) @ eigenvectors.mT

    def conditional_means(self, drugs: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return each cell's mean given the other measured cells in its row. NaN marks untested ``levels``."""
        is_measured = ~np.isnan(levels)
        correlations = self.correlations(drugs)
        z_scores = np.nan_to_num((levels - self.mean[drugs]) / self.deviation[drugs])
        both_measured = is_measured[:, :, None] & is_measured[:, None, :]
        precision = np.linalg.inv(
            np.where(both_measured, correlations, np.eye(drugs.shape[1]))
        )
        weights = np.einsum("rij,rj->ri", precision, z_scores)
        # Gaussian leave-one-out identity: the cell's own value cancels out.
        leave_one_out = z_scores - weights / np.einsum("rii->ri", precision)
        expected_z = np.where(
            is_measured, leave_one_out, np.einsum("rij,rj->ri", correlations, weights)
        )
        return self.mean[drugs] + self.deviation[drugs] * expected_z


def _encode_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum(a, b) << 32 | np.maximum(a, b)


def _estimate_panel(
    isolates: pa.Table, moments: pa.Table, target_drugs: list[str]
) -> pa.Table:
    names = isolates["antibiotic"].combine_chunks()
    values = isolates["level"].combine_chunks().flatten().to_numpy()
    drugs = pa.concat_arrays(
        [
            pa.array(target_drugs, moments["a"].type),
            names.flatten(),
            *moments["a"].chunks,
        ]
    ).unique()
    model = _ImputationModel(moments, drugs)
    panel_size = len(target_drugs)
    row_idx = names.value_parent_indices().to_numpy()
    drug_idx = pc.index_in(names.flatten(), drugs).to_numpy()
    on_panel = drug_idx < panel_size
    levels = np.full((len(isolates), panel_size), np.nan)
    levels[row_idx[on_panel], drug_idx[on_panel]] = values[on_panel]

    # Each row holds the panel drugs, then the isolate's off-panel drugs. Equal-length rows are solved in batches.
    off_panel_idx = np.flatnonzero(~on_panel)
    counts = np.bincount(row_idx[~on_panel], minlength=len(isolates))
    offsets = counts.cumsum() - counts
    estimates = np.empty_like(levels)
    for count in np.unique(counts):
        group_rows = np.flatnonzero(counts == count)
        batch_size = _MATRIX_ENTRIES_PER_BATCH // (panel_size + count) ** 2 + 1
        for rows in np.split(
            group_rows, range(batch_size, len(group_rows), batch_size)
        ):
            value_idx = off_panel_idx[offsets[rows, None] + np.arange(count)]
            batch_drugs = np.hstack(
                [np.tile(np.arange(panel_size), (len(rows), 1)), drug_idx[value_idx]]
            )
            estimates[rows] = model.conditional_means(
                batch_drugs, np.hstack([levels[rows], values[value_idx]])
            )[:, :panel_size]

    isolate_idx = np.repeat(np.arange(len(isolates)), panel_size)
    return pa.table(
        {
            "organism": isolates["organism"].take(isolate_idx),
            "genome_id": isolates["genome_id"].take(isolate_idx),
            "antibiotic": drugs.take(np.tile(np.arange(panel_size), len(isolates))),
            "level": pa.array(levels.ravel(), from_pandas=True).cast(pa.int32()),
            "estimate": estimates.ravel(),
        }
    )
