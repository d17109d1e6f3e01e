"""Row counts that are pre-aggregated before the shuffle.

A tally is a frequency table in which each row represents ``copies`` identical rows. It is aggregated
map-side, so a hot key shuffles only one row per task. Functions that count with ``row_count`` accept
both raw rows and tallies, which lets several reports share one scan.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from micspark.scratch import materialize
from micspark.session import run_concurrently

COPIES = "copies"


def weight(df: DataFrame) -> Column:
    """Return each row's weight: ``copies`` if ``df`` is a tally, otherwise 1."""
    return col(COPIES) if COPIES in df.columns else lit(1)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted row count of ``df``, optionally filtered by ``condition``."""
    return total(weight(df) if condition is None else when(condition, weight(df)))


def tally(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per distinct combination of ``keys``, with its row count in ``copies``."""
    return df.groupBy(*keys).agg(row_count(df).alias(COPIES))


def materialize_tallies(df: DataFrame, *key_lists: Sequence[str]) -> list[DataFrame]:
    """Eagerly materialize one tally per key list, so that several reports can reuse it without recomputation."""
    writes = {
        index: partial(materialize, tally(df, *keys), "tally")
        for index, keys in enumerate(key_lists)
    }
    return list(run_concurrently(df.sparkSession, writes).values())


def compute_marginal_tallies(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per group and distinct value of each column, with the other columns set to null.

    This preserves row counts and single-column distinct counts, but is much smaller than a tally
    of all column combinations. ``copies`` is nonzero only in the first column's grouping set.
    """
    copies = when(grouping(columns[0]) == 0, row_count(df)).otherwise(0)
    grouping_sets = [[*keys, column] for column in columns]
    return df.groupingSets(grouping_sets, *keys, *columns).agg(copies.alias(COPIES))
