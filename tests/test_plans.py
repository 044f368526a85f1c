"""Physical plans: filters reach the scan, columns are pruned, reports stay in the JVM."""

import pytest

from fieldcheck.plans import analytics, imports, notes, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


RANGED = [
    reports.consolidated_trend,
    reports.consolidated_ranking,
    reports.status_matrix,
    reports.interval_counts,
    reports.failed_days,
    reports.daily_kpis,
    reports.failure_dates,
    reports.daily_failed_devices,
]


@pytest.mark.parametrize("job", RANGED, ids=lambda j: j.__name__)
def test_date_range_reaches_the_scan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "sensor_tests" in block]
    assert scans
    for block in scans:
        assert "GreaterThanOrEqual(time_tested" in block and "LessThan(time_tested" in block
        read = next(line for line in block.splitlines() if line.startswith("ReadSchema"))
        assert "technician_name" not in read and "imported_at" not in read


def test_registry_is_broadcast(spark, sf001):
    plan = plan_of(reports.consolidated_trend(spark, sf001))
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan


ALL_JVM = [
    reports.consolidated_trend, reports.matrix_report, reports.consolidated_ranking, reports.interval_counts,
    reports.site_profile, reports.outcome_distribution, reports.failure_streaks, reports.daily_kpis,
    reports.site_fail_export, reports.most_failed, reports.approx_site_profile, imports.import_audit,
    imports.import_reports, notes.notes_summary, notes.delete_notes, notes.latest_matching_notes,
]


@pytest.mark.parametrize("job", ALL_JVM, ids=lambda j: f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}")
def test_reports_have_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_device_days_shuffle_once_after_partial_aggregation(spark, sf001):
    plan = plan_of(reports.device_days(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1 or plan.count("Exchange (") == 1
    assert "partial_min" in plan and "partial_max" in plan


def test_distributed_row_number_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fieldcheck.operators import ranking

    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"), (F.col("id") * 7919 % 5003).alias("v"), "id"
    )
    order = [F.desc("v"), F.asc("id")]
    names = ["-v", "id"]
    plain = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    plain_all = df.withColumn("want_all", F.row_number().over(Window.orderBy(*order)))
    grouped = ranking.global_row_number(df, names, "got", ["g"], splits=6)
    whole = ranking.global_row_number(df, names, "got_all", splits=6)
    a = grouped.join(plain, ["g", "v", "id"])
    assert a.count() == 5000 and a.where("got <> want").count() == 0
    b = whole.join(plain_all, ["g", "v", "id"])
    assert b.count() == 5000 and b.where("got_all <> want_all").count() == 0


def test_partitioned_fact_table_prunes_dates(spark, sf001, tmp_path):
    from fieldcheck.sinks.tables import write_partitioned
    from fieldcheck.sources.tables import read_table, read_tests
    from tests.compare import rows_of_spark

    root = str(tmp_path / "stored")
    write_partitioned(read_tests(spark, sf001), f"{root}/sensor_tests.parquet", ["site", "test_date"])
    read_table(spark, sf001, "site_registry").write.parquet(f"{root}/site_registry.parquet")
    stored = reports.consolidated_trend(spark, root)
    assert rows_of_spark(stored) == rows_of_spark(reports.consolidated_trend(spark, sf001).select(*stored.columns))
    plan = plan_of(stored)
    partition_filters = [ln for ln in plan.splitlines() if ln.startswith("PartitionFilters") and "test_date" in ln]
    assert partition_filters and ">=" in partition_filters[0]


def test_matrix_input_is_a_pruned_site_scan(spark, sf001):
    from fieldcheck.operators import verdicts
    from fieldcheck.sources.tables import read_tests

    site_rows = verdicts.filter_dates(read_tests(spark, sf001), "2026-04-01", "2026-04-30")
    plan = plan_of(verdicts.first_daily_outcomes(site_rows.where("site = 'Kestrel Deep'")))
    scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "PushedFilters" in block)
    assert "EqualTo(site,Kestrel Deep)" in scan and "GreaterThanOrEqual(time_tested" in scan


@pytest.mark.parametrize("job", [analytics.sensor_drift, analytics.technician_failure_ratio, analytics.repeated_imports], ids=lambda j: j.__name__)
def test_copies_are_grouped_only_after_their_shuffle(spark, sf001, job):
    tree = plan_of(job(spark, sf001)).split("\n\n")[0]
    assert "Scan parquet" in tree
    assert "Aggregate" in tree and "Aggregate" not in tree[tree.rindex("Exchange"):]
