"""Job that exports the six standard reports."""

from functools import partial

from pyspark.sql import DataFrame

from micspark.analytics import reports
from micspark.operators.tally import materialize_tallies
from micspark.schemas import PAIR_KEY
from micspark.session import run_concurrently
from micspark.sources import tsv


def export_reports(
    records: DataFrame, clinical_panel: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the reports to ``folder/<name>/*.tsv``, then read them back with ``line_no`` and return them by name.

    Only the fact table is required. Five of the reports are computed from two small pre-aggregated count tables.
    """
    spark = records.sparkSession
    measurement_counts, year_method_counts = materialize_tallies(
        records,
        [*PAIR_KEY, "measurement_value"],
        ["organism", "year_inserted", "laboratory_typing_method"],
    )
    reports_by_name = {
        "q1_records_by_organism": reports.organism_summary(records),
        "q2_top_antibiotics_per_organism": reports.top_antibiotics_per_organism(
            measurement_counts
        ),
        "q3_organism_antibiotic_mic_summary": reports.top_pairs_mic(measurement_counts),
        "q4_records_by_year_organism": reports.yearly_coverage(year_method_counts),
        "q5_typing_methods": reports.typing_methods(year_method_counts),
        "q6_key_clinical_pairs_mic": reports.clinical_pairs_mic(
            measurement_counts, clinical_panel
        ),
    }

    def export_report(name: str, report: DataFrame) -> DataFrame:
        tsv.write_report(report, folder, name)
        return tsv.read_report(spark, folder, name, report.schema)

    return run_concurrently(
        spark,
        {
            name: partial(export_report, name, report)
            for name, report in reports_by_name.items()
        },
    )
