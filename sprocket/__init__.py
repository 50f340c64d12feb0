"""Sales warehouse on Spark: raw extracts to a cleaned layer, a star schema and reports.

Layers:

* ``sources``   -- declared schemas, readers for the raw extracts (Parquet or CSV).
* ``functions`` -- small Column-level helpers (calendar arithmetic, code mapping, rounding).
* ``operators`` -- generic DataFrame-to-DataFrame cleansing, keying and quality operators.
* ``plans``     -- the cleaned-layer tables, the star schema, exploration, analytics and reports.
* ``sinks``     -- versioned table storage with atomic, all-or-nothing layer commits.
* ``streaming`` -- Structured Streaming variants of the sales cleaning and monthly totals.
* ``jobs``      -- one ``(spark, source_dir)`` entry point per named query.
"""

__version__ = "0.1.0"
