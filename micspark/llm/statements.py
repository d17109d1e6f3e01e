"""Reference SQL for the corpus queries that can be expressed in SQL."""

from pathlib import Path

BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql").read_text()
ARCHIVED_PAGES_SQL = Path(__file__).with_name("archived_pages.sql").read_text()
