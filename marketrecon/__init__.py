"""marketrecon: reconcile a marketplace's raw exports into one order-level table with Spark.

The package turns five separately exported tables (orders, order lines, payments,
customer accounts and products) into a trustworthy reconciled dataset, plus the
data-quality figures that explain what was fixed or dropped on the way.

Layout:

* ``functions``  -- column expressions: null tokens, Unicode trimming, money and date parsing.
* ``sources``    -- export descriptions, readers (Parquet, CSV), schema checks and sinks.
* ``operators``  -- DataFrame-to-DataFrame steps: loaders, rollups, reconciliation, reports.
* ``plans``      -- named end-to-end queries taking ``(spark, input_dir)``, and batch jobs.
* ``streaming``  -- Structured Streaming versions of ingest, rollups and reconciliation.
"""

__version__ = "0.1.0"
