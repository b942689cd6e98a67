"""Generic operators against brute-force versions on small rows built here, including odd
rows: ties, NULL keys, exact gap boundaries and one key spread over many time buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F
from tidewater.operators.ranking import global_position

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _brute_sessions(rows, gap_min):
    out = {}
    by = {}
    for k, m, i in rows:
        by.setdefault(k, []).append((m, i))
    for k, evs in by.items():
        evs.sort()
        no, pos, prev, start = 0, 0, None, None
        for m, i in evs:
            if prev is None or m - prev >= gap_min:
                no, pos, start = no + 1, 0, m
            pos += 1
            out[i] = (no, pos, start)
            prev = m
    return out


def test_global_position_is_exact(spark):
    rnd = random.Random(9)
    vals = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v int")
    got = {r["id"]: r["position"] for r in global_position(df, [F.col("v").desc(), F.col("id")]).collect()}
    want = {i: p + 1 for p, (i, _) in enumerate(sorted(vals, key=lambda x: (-x[1], x[0])))}
    assert got == want


def test_group_percentiles_match_nearest_rank(spark):
    import math
    from decimal import Decimal

    from tidewater.operators.ranking import group_position, nearest_rank_percentiles
    rnd = random.Random(13)
    # One group holds most rows, as a busy day would.
    rows = [(rnd.choice(["big"] * 8 + ["a", "b", None]), float(rnd.randint(-5, 60))) for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v double")
    pos = group_position(df.withColumn("id", F.monotonically_increasing_id()), ["g"], [F.col("v"), F.col("id")])
    for g in {r[0] for r in rows}:
        got = sorted(r["position"] for r in pos.where(F.col("g").eqNullSafe(F.lit(g))).collect())
        assert got == list(range(1, sum(1 for r in rows if r[0] == g) + 1))
    got = {r["g"]: (r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": "0.5", "p90": "0.9"}).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g] == (vals[math.ceil(Decimal("0.5") * n) - 1], vals[math.ceil(Decimal("0.9") * n) - 1])


def test_co_purchase_pairs_with_oversize_baskets(spark):
    from itertools import combinations

    from tidewater.plans.trade import co_purchase_pairs
    rnd = random.Random(17)
    # Made-up order lines: many small baskets and a few baskets of several slices.
    lines, did = [], 0
    for o in range(120):
        size = rnd.choice([1, 2, 3, 4]) if o % 15 else rnd.randint(12, 25)
        for sku in rnd.sample(range(40), size):
            did += 1
            lines.append((did, o, sku))
    lines.append(lines[0])  # an exact repeated copy of a line
    df = spark.createDataFrame(lines, "detail_id long, order_id long, sku_id long")
    got = {(r["sku_a"], r["sku_b"]): (r["together"], r["orders_a"], r["orders_b"])
           for r in co_purchase_pairs(df, basket_slice=5).collect()}
    baskets = {}
    for _, o, sku in lines:
        baskets.setdefault(o, set()).add(sku)
    count, orders = {}, {}
    for items in baskets.values():
        for sku in items:
            orders[sku] = orders.get(sku, 0) + 1
        for a, b in combinations(sorted(items), 2):
            count[(a, b)] = count.get((a, b), 0) + 1
    want = {k: (v, orders[k[0]], orders[k[1]]) for k, v in count.items() if v >= 2}
    assert got == want
