"""Lookups and filters for drug panels and regions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from micspark.operators.joins import broadcast_if_small
from micspark.schemas import PAIR_KEY


def get_panel_pairs(drug_panels: DataFrame, name: str) -> DataFrame:
    """Return the ``organism, antibiotic`` pairs in the named panel."""
    return drug_panels.filter(col("panel") == name).select(*PAIR_KEY)


def get_region_countries(region_countries: DataFrame, name: str) -> DataFrame:
    """Return the countries in the named region as ``isolation_country``."""
    countries = region_countries.filter(col("region_name") == name)
    return countries.select(col("country").alias("isolation_country"))


def filter_by_panel(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep rows whose organism and antibiotic are in the panel. Duplicate panel pairs do not duplicate rows."""
    return df.join(broadcast_if_small(panel), PAIR_KEY, "left_semi")


def filter_by_region(df: DataFrame, region: DataFrame) -> DataFrame:
    """Keep rows whose ``isolation_country`` exactly matches a country in the region."""
    return df.join(broadcast_if_small(region), "isolation_country", "left_semi")


def get_panel_drugs(panel: DataFrame) -> DataFrame:
    """Return one row per organism with its sorted, distinct ``drugs``."""
    return panel.groupBy("organism").agg(
        sort_array(collect_set("antibiotic")).alias("drugs")
    )
