"""fieldcheck: Spark jobs for gas-detector pass/fail test records.

The package turns received test workbooks into stored test facts, reduces
raw readings to per-minute and per-day verdicts, and builds the reports a
safety team reads: status matrices, failure and availability trends,
repeat-failure rankings, test-activity counts and maintenance-note views.

Layout:

* ``functions``  Column expressions (dates, ratios, display text).
* ``sources``    Readers for the stored tables, workbooks and the site registry.
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      Named jobs of ``(spark, data_dir, **params) -> DataFrame``.
* ``sinks``      Writers for partitioned tables and report exports.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
