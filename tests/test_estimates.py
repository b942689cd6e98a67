"""Approximate and learned jobs against exact computations and held-out outcomes, and the
identity graph against a union-find over the same links."""

import datetime as dt
from pyspark.sql import functions as F

from tidewater.plans import identity, quality
from tidewater.sources.tables import SCHEMAS, ShopTables, read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d, u in pairs:
        a, b = find(("d", d)), find(("u", u))
        if a != b:
            parent[a] = b
    comps = {}
    for d, u in pairs:
        comps.setdefault(find(("d", d)), set()).update({("d", d), ("u", u)})
    out = {}
    for members in comps.values():
        us = [m[1] for m in members if m[0] == "u"]
        ds = [m[1] for m in members if m[0] == "d"]
        for d in ds:
            out[d] = (min(us), len(us), len(ds))
    return out


def test_identity_graph_matches_union_find(spark, sf001):
    got = {r["device_id"]: (r["identity_id"], r["component_users"], r["component_devices"])
           for r in identity.device_user_identity_graph(spark, sf001).collect()}
    links = identity.device_user_links(read_table(spark, sf001, "app_log")).collect()
    assert got == _union_find([(r["device_id"], r["user_id"]) for r in links])


def test_identity_graph_follows_long_chains(spark):
    # A made-up chain d0-u1-d1-u2-...: labels must travel its whole length.
    pairs = [(f"d{i}", i + 1) for i in range(30)] + [(f"d{i + 1}", i + 1) for i in range(30)] + [("x", 500)]
    links = spark.createDataFrame(pairs, "device_id string, user_id long")
    got = {r["device_id"]: (r["identity_id"], r["component_users"], r["component_devices"])
           for r in identity.identity_components(links).collect()}
    assert got == _union_find(pairs)


def test_column_profiles_match_exact_counts(spark, sf001):
    profile = {(r.table_name, r.column_name): r for r in quality.raw_table_profile(spark, sf001).collect()}
    shop = ShopTables(spark, sf001)
    assert len(profile) == sum(len(getattr(shop, name).columns) for name in SCHEMAS)
    for name in SCHEMAS:
        table = getattr(shop, name)
        text = [f.name for f in table.schema if f.dataType.simpleString() == "string"]
        exact = table.agg(*[F.count_distinct(c).alias(c) for c in table.columns]).first()
        known = table.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in table.columns]).first()
        blank = table.agg(*[F.count_if(F.trim(c) == "").alias(c) for c in text]).first()
        for c in table.columns:
            row = profile[name, c]
            assert (row.rows, row.nulls, row.blanks) == (known.rows, known.rows - known[c], blank[c] if c in text else 0)
            assert abs(row.distinct_values - exact[c]) <= max(2, 0.05 * exact[c])


def test_profile_of_an_empty_table(spark):
    rows = quality.profile_columns(spark.createDataFrame([], "a string, b int"), "empty").collect()
    assert [tuple(r) for r in rows] == [("empty", "a", 0, 0, 0, 0), ("empty", "b", 0, 0, 0, 0)]
