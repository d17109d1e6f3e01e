"""Shared model helpers for fitting per-group aggregates and assigning cross-validation folds."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collect_list,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

FOLDS = 5


def packed(*columns: Column | str) -> Column:
    """Aggregate a group's rows into a sorted ``bins`` matrix. Intended for histograms of bounded size."""
    return sort_array(collect_list(array(*columns).cast("array<double>"))).alias("bins")


def apply_fit(fit_fn: Callable[..., tuple], schema: StructType) -> Column:
    """Apply ``fit_fn`` to each row's ``bins``, passing one NumPy array per packed column."""

    @pandas_udf(schema)
    def fit_batch(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_fn(*np.stack(bins).T) for bins in groups], columns=schema.names
        )

    return fit_batch("bins")


def assign_isolate_fold(folds: int) -> Column:
    """Assign a fold by hashing ``genome_id``, so all results for a genome are held out together."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return pmod(xxhash64("genome_id"), lit(folds)).cast("int")
