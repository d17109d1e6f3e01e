"""Streaming jobs that incrementally update small summary tables without rescanning earlier records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from micspark.analytics.cohorts import DEFAULT_COHORT, Cohort
from micspark.analytics.enrichment import get_latest_metadata, join_country_counts
from micspark.analytics.levels import filter_valid_mics
from micspark.analytics.lookups import filter_by_panel
from micspark.analytics.reports import compute_pair_mic_statistics
from micspark.functions.dates import iso_date, utc_day
from micspark.operators.joins import broadcast_if_small
from micspark.operators.tally import COPIES, tally
from micspark.schemas import (
    COUNTRY,
    DOUBLE,
    TIMESTAMP,
    ISOLATE_KEY,
    LONG,
    PAIR_KEY,
    TEXT,
    struct,
)
from micspark.scratch import materialize, create_temp_folder
from micspark.sources.keyed_table import KeyedTable
from micspark.sources.tables import Table, write_dataset
from micspark.streaming import runner

LATE_AFTER_DAYS = 30

_SERIES_PARTITIONS = 256


class _StreamingSummary:
    """Base class for jobs that maintain the table ``folder/<name>`` from a stream of cleaned records."""

    name: str
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = Table(spark, f"{folder}/{self.name}", self.schema)

    def read(self) -> DataFrame:
        """Read the summary as of the last completed micro-batch."""
        return self.table.read_or_empty()


class MonthlyCoverage(_StreamingSummary):
    """Counts total and late-arriving records per insertion month and organism. Only the counts are kept as state."""

    name = "monthly_coverage"
    schema = struct(month_inserted=TEXT, organism=TEXT, records=LONG, late_records=LONG)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on records with ``fetched_at``. Records without a valid insertion date get a null month."""
        day = iso_date(substring("date_inserted", 1, 10))
        month = when(col("day").isNotNull(), substring("date_inserted", 1, 7))
        is_late = datediff(utc_day("fetched_at"), "day") > LATE_AFTER_DAYS
        counts = (
            records.withColumn("day", day)
            .groupBy(month.alias("month_inserted"), "organism")
            .agg(count("*").alias("records"), count_if(is_late).alias("late_records"))
        )
        return runner.start_aggregate(
            counts, self.table.replace, self.folder, self.name, interval
        )


class ClinicalMedians(_StreamingSummary):
    """Computes the exact MIC range and median per panel pair. The state is a count per pair and distinct value."""

    name = "clinical_medians"
    schema = struct(
        organism=TEXT,
        antibiotic=TEXT,
        n=LONG,
        mic_min=DOUBLE,
        mic_median=DOUBLE,
        mic_max=DOUBLE,
    )

    _HISTOGRAM = struct(
        organism=TEXT, antibiotic=TEXT, measurement_value=DOUBLE, copies=LONG
    )

    def start(
        self,
        records: DataFrame,
        panel: DataFrame,
        min_n: int = 10,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on cleaned records. Only pairs with at least ``min_n`` MICs are included."""

        def publish_statistics(histogram: DataFrame) -> None:
            # Write the batch and read it back, because each action on a stateful batch would update the state again.
            histogram_table = Table(
                self.table.spark, f"{self.table.path}/histogram", self._HISTOGRAM
            )
            histogram_table.replace(histogram)
            self.table.replace(
                compute_pair_mic_statistics(histogram_table.read(), min_n)
            )

        counts = tally(filter_by_panel(records, panel), *PAIR_KEY, "measurement_value")
        return runner.start_aggregate(
            counts, publish_statistics, self.folder, self.name, interval
        )


class CountryCounts(_StreamingSummary):
    """Maintains enriched record counts and exact distinct isolate counts per country and organism for the world map.

    The state consists of the counts, versioned by the last applied batch id, and a table of previously seen
    isolates. Each micro-batch is pre-aggregated by isolate to avoid skew from hot genome ids. The seen-isolate and
    genome-country tables are partitioned by key, so a micro-batch reads only the partitions containing its keys.
    """

    name = "country_counts"
    schema = struct(isolation_country=TEXT, organism=TEXT, records=LONG, isolates=LONG)

    _SEEN = struct(isolate=struct(organism=TEXT, genome_id=TEXT), last_batch=LONG)
    _ORIGINS = struct(
        genome_id=TEXT, countries=ArrayType(struct(isolation_country=TEXT, copies=LONG))
    )

    def start(
        self,
        records: DataFrame,
        metadata: DataFrame,
        cohort: Cohort = DEFAULT_COHORT,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on cleaned records. Countries are read from ``metadata`` once, at startup."""
        lookup_folder = create_temp_folder(self.table.spark, "genome_countries")
        countries = collect_list(F.struct(COUNTRY, COPIES)).alias("countries")
        countries_by_genome = (
            tally(metadata, "genome_id", COUNTRY).groupBy("genome_id").agg(countries)
        )
        KeyedTable(self.table.spark, lookup_folder, self._ORIGINS).merge(
            countries_by_genome
        )

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            seen_isolates = KeyedTable(
                batch_df.sparkSession, f"{self.table.path}/seen_isolates", self._SEEN
            )
            batch_counts = write_dataset(
                tally(batch_df, *ISOLATE_KEY), self.table.path, "last_batch"
            )
            batch_counts = batch_counts.withColumn("isolate", F.struct(*ISOLATE_KEY))
            # Commit the counts before the seen isolates. If the job fails in between, the replay skips the counts.
            current = self.table.edition()
            if current is None or current.version < batch_id:
                country_lookup = KeyedTable(
                    batch_df.sparkSession, lookup_folder, self._ORIGINS
                ).read_around(batch_counts)
                country_lookup = country_lookup.select("genome_id", inline("countries"))
                self.table.replace(
                    self._counts_after(
                        batch_counts,
                        seen_isolates.read_around(batch_counts),
                        country_lookup,
                    ),
                    version=batch_id,
                )
            seen_isolates.merge(batch_counts.withColumn("last_batch", lit(batch_id)))

        isolate_keys = (
            cohort.select(records)
            .select(*ISOLATE_KEY)
            .filter(col("genome_id").isNotNull())
        )
        return runner.start(
            isolate_keys.writeStream.foreachBatch(update_counts),
            self.folder,
            self.name,
            interval,
        )

    def _counts_after(
        self, batch_counts: DataFrame, seen_isolates: DataFrame, metadata: DataFrame
    ) -> DataFrame:
        # Filter with semi-joins first to avoid shuffling the seen isolates or the metadata when the batch is small.
        batch_keys = broadcast_if_small(batch_counts)
        existing_isolates = seen_isolates.join(batch_keys, "isolate", "left_semi")
        country_lookup = metadata.join(batch_keys, "genome_id", "left_semi")
        increments = join_country_counts(
            batch_counts.join(existing_isolates, "isolate", "left"), country_lookup
        ).select(
            COUNTRY,
            "organism",
            col(COPIES).alias("records"),
            col("last_batch").isNull().cast("long").alias("isolates"),
        )
        return (
            increments.filter(col(COUNTRY).isNotNull())
            .unionByName(self.read())
            .groupBy(COUNTRY, "organism")
            .agg(F.sum("records").alias("records"), F.sum("isolates").alias("isolates"))
        )


class NewHighAlerts(_StreamingSummary):
    """Records an alert whenever a download sets a new maximum MIC for a country and panel pair.

    Only the alerts are kept as state. Additional rows can only increase the running maximum, so a measurement that
    is not an alert never becomes one. Late-arriving rows can retract or update alerts, and replays are idempotent.
    """

    name = "new_high_alerts"
    schema = struct(
        isolation_country=TEXT,
        organism=TEXT,
        antibiotic=TEXT,
        fetched_at=TIMESTAMP,
        mic=DOUBLE,
        previous_high=DOUBLE,
    )

    def start(
        self,
        records: DataFrame,
        genomes: DataFrame,
        panel: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on records with ``fetched_at``. Countries are read from ``genomes`` once, at startup."""
        genome_countries = get_latest_metadata(genomes, COUNTRY).filter(
            col(COUNTRY).isNotNull()
        )
        country_lookup = broadcast_if_small(
            materialize(genome_countries, "genome_countries")
        )

        def update_alerts(batch_df: DataFrame, _batch_id: int) -> None:
            candidates = (
                _get_first_occurrences(batch_df, "genome_id")
                .join(country_lookup, "genome_id")
                .drop("genome_id")
            )
            self.table.replace(
                _find_new_highs(
                    candidates.unionByName(self.read().drop("previous_high"))
                )
            )

        measurements = filter_valid_mics(filter_by_panel(records, panel)).select(
            "genome_id", *PAIR_KEY, "mic", "fetched_at"
        )
        return runner.start(
            measurements.writeStream.foreachBatch(update_alerts),
            self.folder,
            self.name,
            interval,
        )


def _get_first_occurrences(measurements: DataFrame, group_col: str) -> DataFrame:
    return measurements.groupBy(group_col, *PAIR_KEY, "mic").agg(
        F.min("fetched_at").alias("fetched_at")
    )


def _find_new_highs(measurements: DataFrame) -> DataFrame:
    """Return the measurements that set a new running maximum MIC for their country and panel pair.

    Only a value's first occurrence can qualify, and a new maximum in the full series is also one within its
    salt bucket. It is therefore safe to deduplicate and pre-filter each bucket before the final pass.
    """

    def filter_new_highs(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(COUNTRY, *PAIR_KEY, *salt_cols).orderBy(
            "fetched_at", desc("mic")
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        with_previous_high = df.withColumn(
            "previous_high", F.max("mic").over(preceding_window)
        )
        return with_previous_high.filter(
            col("previous_high").isNull() | (col("mic") > col("previous_high"))
        )

    salt = pmod(xxhash64("mic"), lit(_SERIES_PARTITIONS))
    return filter_new_highs(
        filter_new_highs(_get_first_occurrences(measurements, COUNTRY), salt)
    )
