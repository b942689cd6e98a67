"""Loads, snapshots, audiences, spans and redeliveries against brute force. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidewater.plans import redelivery
from tidewater.plans.comparisons import differing_ranges, load_diff, snapshot_diff, store_snapshot
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming.alerts import RULE_SCHEMA, route_changes


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_three_copies_against_one_leave_two(spark):
    first = spark.createDataFrame([("a", 1)] * 3 + [("b", None)] * 2 + [(None, 2)], "x string, y int")
    second = spark.createDataFrame([("a", 1)] + [("b", None)] * 2 + [("B", None)], "x string, y int")
    found = load_diff(first, second)
    assert sorted(map(tuple, found.collect()), key=str) == [("B", None, 0, 1), ("a", 1, 3, 1), (None, 2, 1, 0)]
    lost = found.where("first_copies > second_copies")
    left = lost.select("x", "y", F.explode(F.sequence(F.lit(1), F.col("first_copies") - F.col("second_copies")))).select("x", "y")
    assert sorted(left.collect(), key=str) == sorted(first.exceptAll(second).collect(), key=str)


def test_only_differing_folders_are_read(spark):
    rows = [(i, f"s{i % 3}", None if i % 7 else i) for i in range(1000)]
    later = [r for r in rows if r[0] != 500] + [(1001, "new", 1)]
    later[501] = (502, "s0", 5)
    before, after = folder(), folder()
    for path, part in ((before, rows), (after, later)):
        store_snapshot(spark.createDataFrame(part, "id bigint, status string, n int"), f"{path}/t", "id", ["status", "n"], 10, 5)
    assert {tuple(r) for r in differing_ranges(spark, f"{before}/t", f"{after}/t").collect()} == {(10, 50), (20, 100)}
    found = snapshot_diff(spark, f"{before}/t", f"{after}/t", "id", ["status", "n"], "status")
    want = {(500, "removed", (), "s2", None), (1001, "added", (), None, "new"), (502, "changed", ("status", "n"), "s1", "s0")}
    assert {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in found.collect()} == want
    assert snapshot_diff(spark, f"{after}/t", f"{after}/t", "id", ["status", "n"], "status").collect() == []


def near(found: int, exact: int, base: int) -> bool:
    return abs(found - exact) <= max(2, 0.05 * base)


def test_redeliveries_by_day(spark):
    """A day without returning ids reads no other day; a day added again changes nothing."""
    t = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    columns = [c.split()[0] for c in SCHEMAS["app_log"].split(", ")]
    made = [(1, t(1, 1), "a"), (1, t(1, 2), "a"), (2, t(1, 3), "a"), (3, t(2, 1), "a"), (1, t(3, 1), "b"), (1, t(3, 1), "b"), (4, t(3, 2), None)]
    rows = [tuple({"log_id": i, "recv_ts": at, "device_id": d}.get(c) for c in columns) for i, at, d in made]
    path = folder()
    spark.createDataFrame(rows, SCHEMAS["app_log"]).withColumn("day", F.to_date("recv_ts")).write.partitionBy("day").parquet(f"{path}/log")
    audit = redelivery.RedeliveryAudit(spark, f"{path}/log", path)
    for i, day in enumerate(["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-03"]):
        audit.add_day(day, first_day=i == 0)
    held = lambda ids, day: {(r.log_id, r.day.day) for r in audit.earlier_days(spark.createDataFrame([(i,) for i in ids], "log_id bigint"), day).collect()}
    assert held([3], "2026-03-02") == set() and held([1, 3, 4], "2026-03-03") == {(1, 1), (3, 2)}
    found = sorted((r.log_id, r.recv_ts.day, r.first_recv_ts.day, r.changed_columns) for r in audit.redeliveries().collect())
    assert found == [(1, 1, 1, []), (1, 3, 1, ["device_id"]), (1, 3, 1, ["device_id"])]


def test_filters_of_days_stay_small(spark):
    """A day's filter has no more rows than the day has messages, nor than there are segments, and still finds every one of them."""
    path, ids = folder(), spark.range(200_000).withColumnRenamed("id", "log_id")
    empty = spark.createDataFrame([], SCHEMAS["app_log"])
    at = lambda day: F.lit(f"2026-03-0{day} 01:00:00").cast("timestamp").alias("recv_ts")
    log = empty.unionByName(ids.select("log_id", at(1)).union(ids.where("log_id < 5").select("log_id", at(2))), allowMissingColumns=True)
    log.withColumn("day", F.to_date("recv_ts")).write.partitionBy("day").parquet(f"{path}/log")
    audit = redelivery.RedeliveryAudit(spark, f"{path}/log", path)
    audit.add_day("2026-03-01", first_day=True)
    audit.add_day("2026-03-02")
    rows = [spark.read.parquet(f"{path}/filters/day=2026-03-0{day}").count() for day in (1, 2)]
    assert rows[0] <= 1 << 16 and rows[1] <= 5
    assert sorted(r.log_id for r in audit.redeliveries().collect()) == [0, 1, 2, 3, 4]
    assert audit.earlier_days(ids, "2026-03-02").count() == 200_000


def test_redeliveries_of_a_whole_log(spark, sf0001):
    assert_matches(redelivery.log_redelivery_audit(spark, sf0001), sf0001, redelivery.LOG_REDELIVERY_AUDIT_SQL)


def test_changes_go_to_every_route(spark):
    changes = spark.createDataFrame([(1, 5.0, "x"), (2, 1.0, "x"), (3, None, None)], "seq int, amount double, kind string")
    rules = spark.createDataFrame([("big", "amount > 2"), ("x", "kind = 'x'"), ("big", "amount > 3")], RULE_SCHEMA)
    found = sorted((r.seq, r.route) for r in route_changes(changes, rules).collect())
    assert found == [(1, "big"), (1, "x"), (2, "x"), (3, "default")]
    assert {r.route for r in route_changes(changes, rules.limit(0)).collect()} == {"default"}
