"""Analyze the publications cited by records and the sources that dominate the pooled data.

``pmid`` may be the raw array or the fact table's ';'-delimited string. PMIDs are deduplicated within each
record, so a record counts once per publication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from micspark.functions.parsing import pmid_list
from micspark.operators.components import connected_components
from micspark.operators.skew import join_lookup
from micspark.operators.tally import COPIES, compute_marginal_tallies
from micspark.scratch import materialize


def citations(records: DataFrame) -> DataFrame:
    """Explode each record into one row per distinct, non-null ``pmid`` that it cites."""
    return records.withColumn("pmid", explode(_distinct_pmids(records))).filter(
        col("pmid").isNotNull()
    )


def publication_summary(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count records and distinct isolates, organisms, antibiotics and countries per publication."""
    citation_rows = citations(records)
    publication_counts = (
        compute_marginal_tallies(
            citation_rows, ["pmid", "organism"], "genome_id", "antibiotic"
        )
        .groupBy("pmid")
        .agg(
            F.sum(COPIES).alias("records"),
            count_distinct("genome_id").alias("isolates"),
            count_distinct("organism").alias("organisms"),
            count_distinct("antibiotic").alias("antibiotics"),
        )
    )
    genome_countries = (
        metadata.select("genome_id", "isolation_country").dropna().distinct()
    )
    country_counts = (
        join_lookup(
            citation_rows.select("pmid", "genome_id").distinct(),
            genome_countries,
            ["genome_id"],
        )
        .groupBy("pmid")
        .agg(count_distinct("isolation_country").alias("countries"))
    )
    return publication_counts.join(country_counts, "pmid", "left").fillna(
        0, ["countries"]
    )


def find_dominant_sources(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the genomes and publications that account for at least ``min_share`` of all records.

    With map-side partial aggregation, exact counts cost little more than a sketch would.
    """
    genome = struct(col("genome_id"), lit(None).cast("long").alias("pmid"))
    publications = transform(
        _distinct_pmids(records),
        lambda pmid: struct(
            lit(None).cast("string").alias("genome_id"), pmid.alias("pmid")
        ),
    )
    total_records = records.agg(count("*")).scalar()
    return (
        records.select(inline(concat(array(genome), coalesce(publications, array()))))
        .dropna(how="all")
        .groupBy("genome_id", "pmid")
        .agg(count("*").alias("records"))
        .filter(col("records") / total_records >= min_share)
        .select(
            when(col("pmid").isNull(), "genome").otherwise("publication").alias("kind"),
            coalesce("genome_id", col("pmid").cast("string")).alias("source"),
            "records",
        )
    )


def study_families(records: DataFrame) -> DataFrame:
    """Group publications that share isolates, directly or transitively.

    Each genome's publications are linked to its minimum PMID (the anchor). This gives the same connected
    components as linking all pairs, with one edge per citation, even for a control strain used in every study.
    """
    citation_rows = citations(records.filter(col("genome_id").isNotNull()))
    genome_pmids = materialize(
        citation_rows.select("genome_id", "pmid").distinct(), "citations"
    )
    anchors = genome_pmids.groupBy("genome_id").agg(F.min("pmid").alias("anchor"))
    edges = (
        join_lookup(genome_pmids, anchors, ["genome_id"])
        .groupBy("pmid", "anchor")
        .agg(count("*").alias("genomes"))
    )
    edges = materialize(edges, "ties")

    components = connected_components(
        edges.select(col("pmid").alias("a"), col("anchor").alias("b"))
    )
    # Count each genome only at its anchor, so family totals can be summed without a distinct count.
    anchor_genome_count = when(col("pmid") == col("anchor"), col("genomes")).otherwise(
        0
    )
    members = (
        edges.groupBy("pmid")
        .agg(F.sum(anchor_genome_count).alias("genomes"))
        .join(components.withColumnRenamed("node", "pmid"), "pmid", "left")
        .withColumn("component", coalesce("component", "pmid"))
    )
    members = materialize(members, "family_members")
    families = members.groupBy("component").agg(
        F.min("pmid").alias("family_id"),
        count("*").alias("family_publications"),
        F.sum("genomes").alias("family_isolates"),
    )
    return join_lookup(
        members.select("pmid", "component"), families, ["component"]
    ).drop("component")


def _distinct_pmids(records: DataFrame) -> Column:
    pmids = col("pmid")
    pmid_array = (
        pmids
        if isinstance(records.schema["pmid"].dataType, ArrayType)
        else pmid_list(pmids)
    )
    return array_distinct(pmid_array)
