"""Station availability analytics for docked bike-share networks, on Spark.

The package turns station-status snapshots in the GBFS format into a keyed,
duplicate-free history, classes every reading (operating, empty, full, in
outage), builds a station dimension, an hourly fact and a gap-aware outage
episode fact, and answers which stations to rebalance and at what hour.

Layout:

* ``functions``  column helpers: exact rounding, UTC time arithmetic, feed fields
* ``sources``    table schemas, stored-table access, feed payload parsing
* ``operators``  DataFrame -> DataFrame transformations (staging, marts,
                 episodes, reports, data-quality checks, diagnostics)
* ``plans``      whole jobs that read and write tables (ingestion, model build)
* ``streaming``  Structured Streaming versions of the collection jobs
* ``jobs``       one ``(spark, root)`` callable per query over a folder of tables
"""

DEFAULT_START = "2026-03-02 06:00:00"
