"""Recommendations against what users ordered later, and their rules on small rows."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.functions.columns import known_user
from tidewater.plans import recommend
from tidewater.plans.common import first_images, lines_once
from tidewater.sources.tables import ShopTables


def ordered(t: ShopTables):
    orders = first_images(t.order_binlog, "user_id", "create_ts").withColumn("user_id", known_user())
    return (lines_once(t.order_detail).select("order_id", "sku_id").join(orders, "order_id").where("user_id is not null")
            .select("user_id", "sku_id", (F.col("create_ts") < F.lit("2026-03-24 00:00:00+00:00").cast("timestamp")).alias("past"))
            .distinct().toPandas())


def test_half_of_later_buyers_find_a_new_product_among_their_ten(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = recommend.sku_recommendations(spark, base).toPandas()
    t = ShopTables(spark, base)
    on_sale = {r.sku_id for r in t.sku_dim.where("is_sale").collect()}
    lines = ordered(t)
    past = set(map(tuple, lines[lines.past][["user_id", "sku_id"]].to_numpy()))
    assert (got.groupby("user_id")["rank"].apply(sorted).map(lambda r: r == list(range(1, 11)))).all()
    offered = set(map(tuple, got[["user_id", "sku_id"]].to_numpy()))
    assert len(offered) == len(got) and not offered & past and set(got.sku_id) <= on_sale
    users = set(got.user_id)
    later = {(u, s) for u, s in lines[~lines.past][["user_id", "sku_id"]].to_numpy() if s in on_sale and u in users} - past
    buyers = {u for u, _ in later}
    hits = {u for u, _ in later & offered}
    assert len(buyers) > 100 and len(hits) / len(buyers) >= 0.5, (len(hits), len(buyers))


def test_users_without_views_get_best_sellers_they_lack(spark):
    ts = "timestamp'2026-03-0{} 10:00:00+00:00'"
    log = spark.sql(f"select 1L log_id, 'd' device_id, 9L user_id, 'start' event_type, {ts.format(5)} ts, {ts.format(5)} recv_ts, "
                    "cast(null as string) props")
    orders = spark.sql(f"select id order_id, id seq, id user_id, {ts.format(2)} create_ts from range(1, 5)")
    # User 1 bought products 1 to 3, users 2 to 4 bought product 1; product 5 is not on sale.
    lines = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 1), (5, 3, 1), (6, 4, 1), (7, 4, 5), (7, 4, 5)],
                                  "detail_id long, order_id long, sku_id long")
    products = spark.sql("select id sku_id, 'c' category3, id <> 5 is_sale from range(1, 8)")
    rows = recommend.recommendations(log, orders, lines, products, k=3).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        found.setdefault(r.user_id, []).append(r.sku_id)
    assert found == {1: [4, 6, 7], 2: [2, 3, 4], 3: [2, 3, 4], 4: [2, 3, 4], 9: [1, 2, 3]}
