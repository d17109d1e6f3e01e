"""CLI entry point for ``python -m micspark`` and ``spark-submit``."""

from micspark.cli import main

raise SystemExit(main())
