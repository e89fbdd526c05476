"""Manufacturing-operations analytics on Apache Spark.

The package cleans raw plant feeds (machine events, production orders,
shipments, material receipts, planner forecasts and plant P&L) into silver
tables under declared quality rules, rolls them up into daily gold KPI tables,
answers operational questions over them, raises threshold alerts, profiles the
results for drift, and trains and scores a late-delivery risk model.

Layout:

* ``sources``   -- readers with declared schemas, the calendar, ingest stamps
  and the table store (``Lake``).
* ``functions`` -- column expressions: date windows, KPI formulas, coercion.
* ``operators`` -- DataFrame-to-DataFrame building blocks: quality rules,
  latest-version dedupe, silver cleaning, gold aggregation, named measures,
  top-k, profiling and the risk model.
* ``plans``     -- the operational reports, dashboard datasets, questions,
  alerts and scorecards, written over gold frames.
* ``streaming`` -- incremental upkeep of silver and gold from a raw feed.
* ``jobs``      -- one callable per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
