"""Named jobs: ``(spark, data_dir, **params) -> DataFrame``.

* ``reports``      reports over the stored test facts
* ``notes``        maintenance-note views and note requests
* ``imports``      workbook import steps and the per-file audit
* ``registry``     site registry views and edits (without writing)
* ``maintenance``  jobs that write tables: facts, rollup, refresh, import, scheduled run
* ``serving``      verdict reports read from the stored device-day rollup
* ``analytics``    lineage, estimation and risk jobs
* ``sql``          DuckDB statements stating what many jobs return
"""
