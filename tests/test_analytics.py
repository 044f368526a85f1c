"""Serial groups against union-find, estimated counts within bounds, and risk model quality."""

import datetime as dt

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fieldcheck.operators import lineage, reliability, risk
from fieldcheck.plans import analytics, reports
from fieldcheck.schemas import SENSOR_TESTS
from fieldcheck.sources.tables import read_tests
from tests.test_plans import plan_of


def union_find_groups(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for serial, device in links:
        a, b = find(("s", serial)), find(("d", device))
        if a != b:
            parent[a] = b
    groups = {}
    for _, device in links:
        groups.setdefault(find(("d", device)), set()).add(device)
    return {d: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for d in g}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_serial_groups_match_union_find(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    links = duckdb.sql(
        f"SELECT DISTINCT serial, equipment_id FROM '{d}/sensor_tests.parquet' "
        "WHERE equipment_id IS NOT NULL AND serial IS NOT NULL AND serial <> ''"
    ).fetchall()
    got = {r.equipment_id: (r.group_id, r.group_size) for r in analytics.serial_device_groups(spark, d).collect()}
    assert got == union_find_groups(links)


def test_serial_groups_chain(spark):
    # Made-up chain: A-B share s1, B-C share s2, C-D share s3; E alone; F-G share s9.
    rows = [("A", "s1"), ("B", "s1"), ("B", "s2"), ("C", "s2"), ("C", "s3"), ("D", "s3"), ("E", "s4"),
            ("F", "s9"), ("G", "s9"), ("G", ""), ("H", None)]
    full = [(i, "X", eq, serial, None, None, None, None, None, None, None, None, "pass", "f", i, None)
            for i, (eq, serial) in enumerate(rows)]
    tests = spark.createDataFrame(full, SENSOR_TESTS)
    got = {r.equipment_id: (r.group_id, r.group_size) for r in lineage.serial_device_groups(spark, tests).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "F": ("F", 2), "G": ("F", 2)}


def within(approx, exact):
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimated_distinct_counts(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    exact = {r.site: r for r in reports.site_profile(spark, d).collect()}
    for r in reports.approx_site_profile(spark, d).collect():
        e = exact[r.site]
        assert (r.total_records, r.first_date, r.last_date) == (e.total_records, e.first_date, e.last_date)
        assert within(r.approx_equipment, e.unique_equipment)
    tests = read_tests(spark, d)
    exact_daily = {
        (r.site, r.test_date): (r.n, r.rows)
        for r in tests.groupBy("site", "test_date")
        .agg(F.count_distinct("equipment_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .where("n > 0")
        .collect()
    }
    got = {(r.site, r.test_date): r for r in reports.approx_daily_devices(spark, d).collect()}
    assert set(got) == set(exact_daily)
    for k, r in got.items():
        assert r.test_rows == exact_daily[k][1] and within(r.approx_devices, exact_daily[k][0])


def test_risk_model_ranks_next_day_failures(spark, sf001):
    scored = analytics.failure_risk_model(spark, sf001)
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    dates = scored.agg(F.min("test_date"), F.max("test_date")).first()
    assert str(dates[0]) >= "2026-05-01" and str(dates[1]) <= "2026-05-31"
    labels = risk.device_day_features(read_tests(spark, sf001)).select("site", "equipment_id", "test_date", "label")
    labelled = scored.join(labels, ["site", "equipment_id", "test_date"]).where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.6


def test_serial_groups_long_chain(spark):
    # Made-up chain of 300 devices, each sharing one serial with the next, plus a second
    # component whose serial is carried by 50 devices at once.
    rows = [(f"D{i:04d}", f"s{i}") for i in range(300)] + [(f"D{i:04d}", f"s{i - 1}") for i in range(1, 300)]
    rows += [(f"H{i:03d}", "hub") for i in range(50)]
    full = [(i, "X", eq, serial, None, None, None, None, None, None, None, None, "pass", "f", i, None)
            for i, (eq, serial) in enumerate(rows)]
    tests = spark.createDataFrame(full, SENSOR_TESTS)
    got = {r.equipment_id: (r.group_id, r.group_size) for r in lineage.serial_device_groups(spark, tests).collect()}
    want = {f"D{i:04d}": ("D0000", 300) for i in range(300)} | {f"H{i:03d}": ("H000", 50) for i in range(50)}
    assert got == want


@pytest.fixture(scope="module")
def copied_tests(spark):
    """Invented tests of one sensor: copies, rows that differ from each other in a single cell, and rows without a device."""
    usual = {
        "site": "Pit One", "equipment_id": "D1", "serial": "S1", "employee_id": "E1", "time_tested": dt.datetime(2026, 5, 20, 6), "gas_type": " co",
        "measured_value": 0.0, "outcome": "fail", "source_file": "a.xlsx", "source_row": 2, "imported_at": dt.datetime(2026, 5, 21),
    }
    earlier = {"time_tested": dt.datetime(2026, 4, 1, 6), "measured_value": 4.0, "outcome": "pass"}
    changes = [
        {}, {"measured_value": -0.0}, {"source_row": 3, "measured_value": -0.0}, earlier, earlier, earlier | {"section": "A"}, earlier | {"shift": "A"},
        earlier | {"measured_value": 1.0, "source_file": "b.xlsx"}, {"equipment_id": None}, {"equipment_id": None}, {"employee_id": ""}, {"serial": None, "employee_id": None},
    ]
    rows = [usual | change | {"test_id": i} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r.get(f) for f in SENSOR_TESTS.fieldNames()) for r in rows], SENSOR_TESTS)


def test_sensor_drift_counts_copies_once(copied_tests):
    got = [tuple(r) for r in reliability.sensor_drift(copied_tests, "2026-05-31").collect()]
    # The row without an employee is another reading of the sensor; the one without a serial is none.
    assert [(*r[:5], str(r[5]), r[6], str(r[7])) for r in got] == [("D1", "S1", "CO", 3, 4, "0.0", 4.0, "0.0")]
    assert reliability.sensor_drift(copied_tests.limit(0), "2026-05-31").collect() == []


def test_technician_failure_ratio_counts_copies_once(copied_tests):
    got = [tuple(r) for r in reliability.technician_failure_ratio(copied_tests).collect()]
    # Of six different tests of the device two failed; the rows without a device or an employee don't count.
    assert got == [("E1", 6, 2, 2.0, 1.0)]
    assert reliability.technician_failure_ratio(copied_tests.limit(0)).collect() == []


@pytest.mark.parametrize("job", [analytics.sensor_drift, analytics.technician_failure_ratio], ids=lambda j: j.__name__)
def test_rows_of_a_device_in_one_file_are_shuffled_together(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    widest = next(line for line in plan.splitlines() if "hashpartitioning(source_file#" in line)
    assert "equipment_id#" in widest and "time_tested#" not in widest and "source_row#" not in widest
