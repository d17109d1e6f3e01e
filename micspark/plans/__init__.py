"""Predefined queries over an archive folder, each a function of ``(spark, data_dir)``.

They run the analyses, models, jobs and streams on the archive's tables with the standard parameters.
Queries that write output take an ``out_dir``, which defaults to a new folder in ``spark.checkpoint.dir``.
Where a query can be expressed in plain SQL, that SQL is stored alongside it and the tests compare the results.
"""
