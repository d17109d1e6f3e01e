"""Statistical models, fitted on compact sufficient statistics that Spark aggregates from the records."""
