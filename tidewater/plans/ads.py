"""Report layer (ads): daily headline figures and business reports for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import known_user, money, money_sum, utc_day, with_payload
from tidewater.operators.dedup import first_per_key
from tidewater.operators.ranking import first_k
from tidewater.plans.common import (
    PERIOD_FIRST_DAY, PERIOD_LAST_DAY, changes_once, day_spine, first_images, first_success,
    lines_once, log_once, payments_once, with_day, with_kind,
)
from tidewater.sources.tables import ShopTables


def daily_kpi(app_log: DataFrame, user_binlog: DataFrame, order_binlog: DataFrame,
              payment_log: DataFrame, first_day: str = PERIOD_FIRST_DAY,
              last_day: str = PERIOD_LAST_DAY) -> DataFrame:
    """Daily active users and devices, new users, orders, buyers, order amount, paid orders
    and paid amount, one row per day of the period (zeros where nothing happened)."""
    spark = app_log.sparkSession
    log = with_day(log_once(app_log, "ts", "user_id", "device_id").where(F.col("ts").isNotNull()))
    active = log.groupBy("day").agg(
        F.count_distinct(known_user("user_id")).alias("dau"),
        F.count_distinct("device_id").alias("active_devices"))
    new_users = (user_binlog.select("user_id", utc_day("create_ts").alias("day")).distinct()
                 .groupBy("day").agg(F.count(F.lit(1)).alias("new_users")))
    orders = with_day(first_images(order_binlog, "user_id", "create_ts", "total_amount"), "create_ts")
    order_stats = orders.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        money_sum("total_amount").alias("gmv"))
    paid = with_day(first_success(payment_log, "amount"), "pay_ts").groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"), money_sum("amount").alias("paid_amount"))
    out = (day_spine(spark, first_day, last_day)
           .join(active, "day", "left").join(new_users, "day", "left")
           .join(order_stats, "day", "left").join(paid, "day", "left"))
    zero = F.lit(0).cast("decimal(18,2)")
    return out.select(
        "day",
        F.coalesce("dau", F.lit(0)).alias("dau"),
        F.coalesce("active_devices", F.lit(0)).alias("active_devices"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce("gmv", zero).alias("gmv"),
        F.coalesce("paid_orders", F.lit(0)).alias("paid_orders"),
        F.coalesce("paid_amount", zero).alias("paid_amount"),
    )


def ads_daily_kpi(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_kpi(t.app_log, t.user_binlog, t.order_binlog, t.payment_log)


DAILY_KPI_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)),
log AS (
  SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1),
act AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
         COUNT(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS dau,
         COUNT(DISTINCT device_id) AS active_devices
  FROM log WHERE ts IS NOT NULL GROUP BY 1),
nu AS (
  SELECT day, COUNT(*) AS new_users FROM (
    SELECT DISTINCT user_id, CAST(timezone('UTC', create_ts) AS DATE) AS day FROM user_binlog) GROUP BY 1),
o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
os AS (
  SELECT CAST(timezone('UTC', create_ts) AS DATE) AS day, COUNT(*) AS orders,
         COUNT(DISTINCT user_id) AS buyers, SUM(CAST(total_amount AS DECIMAL(18,2))) AS gmv
  FROM o GROUP BY 1),
p AS (
  SELECT * FROM payment_log WHERE status = 'success'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pay_ts, pay_id) = 1),
ps AS (
  SELECT CAST(timezone('UTC', pay_ts) AS DATE) AS day, COUNT(*) AS paid_orders,
         SUM(CAST(amount AS DECIMAL(18,2))) AS paid_amount FROM p GROUP BY 1)
SELECT days.day,
       COALESCE(dau, 0) AS dau, COALESCE(active_devices, 0) AS active_devices,
       COALESCE(new_users, 0) AS new_users, COALESCE(orders, 0) AS orders,
       COALESCE(buyers, 0) AS buyers, CAST(COALESCE(gmv, 0) AS DECIMAL(18,2)) AS gmv,
       COALESCE(paid_orders, 0) AS paid_orders,
       CAST(COALESCE(paid_amount, 0) AS DECIMAL(18,2)) AS paid_amount
FROM days LEFT JOIN act USING (day) LEFT JOIN nu USING (day) LEFT JOIN os USING (day)
LEFT JOIN ps USING (day)
"""


def province_gmv_daily(order_binlog: DataFrame, province_dim: DataFrame) -> DataFrame:
    """Daily orders, buyers and order amount per province, with province and region names."""
    orders = with_day(first_images(order_binlog, "province_id", "user_id", "create_ts", "total_amount"), "create_ts")
    stats = orders.groupBy("day", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        money_sum("total_amount").alias("gmv"))
    names = province_dim.select("province_id", "province_name", "region_name")
    return stats.join(names, "province_id", "left").select(
        "day", "province_id", "province_name", "region_name", "orders", "buyers", "gmv")


def ads_province_gmv_daily(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return province_gmv_daily(t.order_binlog, t.province_dim)


PROVINCE_GMV_DAILY_SQL = """
WITH o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
s AS (
  SELECT CAST(timezone('UTC', create_ts) AS DATE) AS day, province_id, COUNT(*) AS orders,
         COUNT(DISTINCT user_id) AS buyers,
         CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv
  FROM o GROUP BY 1, 2)
SELECT s.day, s.province_id, p.province_name, p.region_name, s.orders, s.buyers, s.gmv
FROM s LEFT JOIN province_dim p ON s.province_id = p.province_id
"""


def gmv_rollup_region(order_binlog: DataFrame, province_dim: DataFrame) -> DataFrame:
    """Order amount and count per (region, province), per region and in total.

    ``level`` is Spark's grouping id: 0 for a (region, province) row, 1 for a region subtotal,
    3 for the grand total, so a subtotal is never confused with a group whose name is NULL.
    """
    orders = first_images(order_binlog, "province_id", "total_amount")
    names = province_dim.select("province_id", "province_name", "region_name")
    joined = orders.join(names, "province_id", "left")
    return (joined.rollup("region_name", "province_name")
            .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("orders"),
                 money_sum("total_amount").alias("gmv"))
            .select("level", "region_name", "province_name", "orders", "gmv"))


def ads_gmv_rollup_region(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return gmv_rollup_region(t.order_binlog, t.province_dim)


GMV_ROLLUP_REGION_SQL = """
WITH o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
j AS (
  SELECT p.region_name, p.province_name, o.total_amount
  FROM o LEFT JOIN province_dim p ON o.province_id = p.province_id)
SELECT 0 AS level, region_name, province_name, COUNT(*) AS orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv
FROM j GROUP BY region_name, province_name
UNION ALL
SELECT 1, region_name, NULL, COUNT(*), CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2))
FROM j GROUP BY region_name
UNION ALL
SELECT 3, NULL, NULL, COUNT(*), CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) FROM j
"""


def top_sku_daily(order_detail: DataFrame, sku_dim: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per day by ordered amount (ties by sku id), with name and quantity."""
    lines = with_day(lines_once(order_detail), "create_ts")
    per_sku = lines.groupBy("day", "sku_id").agg(
        money_sum("split_total_amount").alias("amount"), F.sum("sku_num").cast("long").alias("qty"))
    ranked = first_k(per_sku, ["day"], [F.col("amount").desc(), F.col("sku_id").asc()], k)
    return (ranked.join(sku_dim.select("sku_id", "sku_name"), "sku_id", "left")
            .select("day", "rank", "sku_id", "sku_name", "amount", "qty"))


def ads_top_sku_daily(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return top_sku_daily(t.order_detail, t.sku_dim)


TOP_SKU_DAILY_SQL = """
WITH l AS (SELECT DISTINCT ON (detail_id) * FROM order_detail),
s AS (
  SELECT CAST(timezone('UTC', create_ts) AS DATE) AS day, sku_id,
         CAST(SUM(CAST(split_total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount,
         CAST(SUM(sku_num) AS BIGINT) AS qty
  FROM l GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY amount DESC, sku_id) AS INTEGER) AS rank FROM s)
SELECT r.day, r.rank, r.sku_id, d.sku_name, r.amount, r.qty
FROM r LEFT JOIN sku_dim d ON r.sku_id = d.sku_id WHERE r.rank <= 10
"""


def traffic_channel_daily(app_log: DataFrame) -> DataFrame:
    """Daily devices, app starts, page views and total page dwell time per channel."""
    log = with_day(with_kind(log_once(app_log, "ts", "device_id", "channel", "event_type", "props")
                             .where(F.col("ts").isNotNull())))
    log = with_payload(log, ints=("during_time",))
    dwell = F.when(F.col("kind") == "page", F.col("during_time"))
    return log.groupBy("day", "channel").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.when(F.col("kind") == "start", 1)).alias("starts"),
        F.count(F.when(F.col("kind") == "page", 1)).alias("page_views"),
        F.coalesce(F.sum(dwell), F.lit(0)).cast("long").alias("dwell_ms"))


def ads_traffic_channel_daily(spark: SparkSession, base: str) -> DataFrame:
    return traffic_channel_daily(ShopTables(spark, base).app_log)


TRAFFIC_CHANNEL_DAILY_SQL = """
WITH log AS (
  SELECT *, lower(trim(event_type)) AS kind,
         CASE WHEN json_valid(props) THEN CAST(props AS JSON) END AS j
  FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, channel,
       COUNT(DISTINCT device_id) AS devices,
       COUNT(*) FILTER (WHERE kind = 'start') AS starts,
       COUNT(*) FILTER (WHERE kind = 'page') AS page_views,
       CAST(COALESCE(SUM(CASE WHEN kind = 'page' THEN TRY_CAST(j->>'$.during_time' AS BIGINT) END), 0) AS BIGINT) AS dwell_ms
FROM log WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# Page ids of the shopping funnel's stages, in funnel order.
FUNNEL_PAGES = ("home", "good_detail", "cart", "trade", "payment")


def funnel_daily(app_log: DataFrame) -> DataFrame:
    """Daily devices reaching each funnel page, each stage counted independently."""
    pages = with_day(with_kind(log_once(app_log, "ts", "device_id", "event_type", "page_id")
                               .where(F.col("ts").isNotNull())).where(F.col("kind") == "page"))
    names = ("home", "detail", "cart", "trade", "payment")
    per_device = pages.groupBy("day", "device_id").agg(
        *[F.max((F.col("page_id") == p).cast("int")).alias(n) for p, n in zip(FUNNEL_PAGES, names)])
    return per_device.groupBy("day").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


def ads_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    return funnel_daily(ShopTables(spark, base).app_log)


FUNNEL_DAILY_SQL = """
WITH log AS (
  SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       COUNT(DISTINCT device_id) FILTER (WHERE page_id = 'home') AS home,
       COUNT(DISTINCT device_id) FILTER (WHERE page_id = 'good_detail') AS detail,
       COUNT(DISTINCT device_id) FILTER (WHERE page_id = 'cart') AS cart,
       COUNT(DISTINCT device_id) FILTER (WHERE page_id = 'trade') AS trade,
       COUNT(DISTINCT device_id) FILTER (WHERE page_id = 'payment') AS payment
FROM log WHERE ts IS NOT NULL AND lower(trim(event_type)) = 'page' GROUP BY 1
"""


def device_retention(app_log: DataFrame, first_day: str = PERIOD_FIRST_DAY,
                     last_day: str = PERIOD_LAST_DAY, horizon: int = 7) -> DataFrame:
    """Of devices first seen on a day, how many are active again exactly 1 to ``horizon`` days later."""
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    log = with_day(log_once(app_log, "ts", "device_id").where(F.col("ts").isNotNull()))
    active = log.where((F.col("day") >= lo) & (F.col("day") <= hi)).select("device_id", "day").distinct()
    first = active.groupBy("device_id").agg(F.min("day").alias("cohort_day"))
    cohorts = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    returns = (active.join(first, "device_id")
               .withColumn("n", F.datediff("day", "cohort_day"))
               .where((F.col("n") >= 1) & (F.col("n") <= horizon))
               .groupBy("cohort_day", "n").agg(F.count(F.lit(1)).alias("retained")))
    grid = (cohorts.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .where(F.date_add("cohort_day", F.col("n")) <= hi))
    return (grid.join(returns, ["cohort_day", "n"], "left")
            .select("cohort_day", F.col("n").cast("int").alias("n"), "cohort_size",
                    F.coalesce("retained", F.lit(0)).alias("retained"))
            .withColumn("rate", F.col("retained") / F.col("cohort_size")))


def ads_device_retention(spark: SparkSession, base: str) -> DataFrame:
    return device_retention(ShopTables(spark, base).app_log)


DEVICE_RETENTION_SQL = """
WITH log AS (
  SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1),
a AS (
  SELECT DISTINCT device_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM log
  WHERE ts IS NOT NULL AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'),
f AS (SELECT device_id, MIN(day) AS cohort_day FROM a GROUP BY 1),
c AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_day, cohort_size, CAST(n AS INTEGER) AS n FROM c, range(1, 8) t(n)
      WHERE cohort_day + CAST(n AS INTEGER) <= DATE '2026-03-30'),
r AS (SELECT f.cohort_day, CAST(a.day - f.cohort_day AS INTEGER) AS n, COUNT(*) AS retained
      FROM a JOIN f USING (device_id) WHERE a.day - f.cohort_day BETWEEN 1 AND 7 GROUP BY 1, 2)
SELECT g.cohort_day, g.n, g.cohort_size, COALESCE(r.retained, 0) AS retained,
       COALESCE(r.retained, 0) / g.cohort_size AS rate
FROM g LEFT JOIN r USING (cohort_day, n)
"""


def new_user_first_order(user_binlog: DataFrame, order_binlog: DataFrame,
                         first_day: str = PERIOD_FIRST_DAY, end_day: str = "2026-03-31") -> DataFrame:
    """Users registered in ``[first_day, end_day)``, their first order and the days to it."""
    users = (first_per_key(user_binlog.select("user_id", "seq", "create_ts"), ["user_id"], [F.col("seq")])
             .where((F.col("create_ts") >= F.to_timestamp(F.lit(first_day + " 00:00:00+00:00")))
                    & (F.col("create_ts") < F.to_timestamp(F.lit(end_day + " 00:00:00+00:00"))))
             .select("user_id", F.col("create_ts").alias("register_ts")))
    orders = first_images(order_binlog, "user_id", "create_ts", "total_amount").where(F.col("user_id").isNotNull())
    first = first_per_key(orders, ["user_id"], [F.col("create_ts"), F.col("order_id")]).select(
        "user_id", F.col("order_id").alias("first_order_id"), F.col("create_ts").alias("first_order_ts"),
        F.col("total_amount").alias("first_amount"))
    return (users.join(first, "user_id", "left")
            .withColumn("days_to_first", F.datediff(utc_day("first_order_ts"), utc_day("register_ts")).cast("int")))


def ads_new_user_first_order(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return new_user_first_order(t.user_binlog, t.order_binlog)


NEW_USER_FIRST_ORDER_SQL = """
WITH u AS (
  SELECT user_id, create_ts AS register_ts FROM user_binlog
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1),
o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
f AS (
  SELECT user_id, order_id AS first_order_id, create_ts AS first_order_ts, total_amount AS first_amount
  FROM o WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_ts, order_id) = 1)
SELECT u.user_id, u.register_ts, f.first_order_id, f.first_order_ts, f.first_amount,
       CAST(CAST(timezone('UTC', f.first_order_ts) AS DATE) - CAST(timezone('UTC', u.register_ts) AS DATE) AS INTEGER) AS days_to_first
FROM u LEFT JOIN f USING (user_id)
WHERE u.register_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND u.register_ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
"""


def repurchase_by_category(order_detail: DataFrame, order_binlog: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Buyers and repeat buyers (two or more distinct orders) per top-level category."""
    lines = lines_once(order_detail).select("order_id", "sku_id")
    owners = first_images(order_binlog, "user_id").where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    cats = sku_dim.select("sku_id", "category1")
    per_user = (lines.join(owners, "order_id").join(cats, "sku_id")
                .groupBy("category1", "user_id").agg(F.count_distinct("order_id").alias("n")))
    return (per_user.groupBy("category1").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def ads_repurchase_by_category(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return repurchase_by_category(t.order_detail, t.order_binlog, t.sku_dim)


REPURCHASE_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT ON (detail_id) * FROM order_detail),
o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
u AS (
  SELECT s.category1, o.user_id, COUNT(DISTINCT l.order_id) AS n
  FROM l JOIN o ON l.order_id = o.order_id JOIN sku_dim s ON l.sku_id = s.sku_id
  WHERE o.user_id IS NOT NULL GROUP BY 1, 2)
SELECT category1, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE n >= 2)) / COUNT(*) AS repeat_rate
FROM u GROUP BY 1
"""


def order_status_rates(order_binlog: DataFrame) -> DataFrame:
    """Per creation day: live orders, cancelled, ever refunded and still unpaid."""
    changes = order_binlog.select("order_id", "seq", "op", "order_status", "create_ts")
    per_order = changes.groupBy("order_id").agg(
        F.max_by(F.struct("op", "order_status", "create_ts"), "seq").alias("cur"),
        F.max(F.col("order_status").isin("refunding", "refunded").cast("int")).alias("refunded"))
    live = per_order.where(F.col("cur.op") != "D").withColumn("day", utc_day("cur.create_ts"))
    return (live.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("cur.order_status") == "cancelled", 1)).alias("cancelled"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("long").alias("refunded"),
        F.count(F.when(F.col("cur.order_status") == "created", 1)).alias("unpaid"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("orders")))


def ads_order_status_rates(spark: SparkSession, base: str) -> DataFrame:
    return order_status_rates(ShopTables(spark, base).order_binlog)


ORDER_STATUS_RATES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_binlog),
cur AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
rf AS (SELECT DISTINCT order_id FROM c WHERE order_status IN ('refunding', 'refunded'))
SELECT CAST(timezone('UTC', cur.create_ts) AS DATE) AS day, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE order_status = 'cancelled') AS cancelled,
       COUNT(rf.order_id) AS refunded,
       COUNT(*) FILTER (WHERE order_status = 'created') AS unpaid,
       (COUNT(*) FILTER (WHERE order_status = 'cancelled')) / COUNT(*) AS cancel_rate
FROM cur LEFT JOIN rf USING (order_id) WHERE cur.op <> 'D' GROUP BY 1
"""


def payment_type_daily(payment_log: DataFrame) -> DataFrame:
    """Daily successful and failed attempts and paid amount per payment type."""
    pays = with_day(payments_once(payment_log, "order_id", "payment_type", "amount", "status", "pay_ts"), "pay_ts")
    ok = F.col("status") == "success"
    return pays.groupBy("day", "payment_type").agg(
        F.count(F.when(ok, 1)).alias("success"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count_distinct(F.when(ok, F.col("order_id"))).alias("paid_orders"),
        F.coalesce(money_sum(F.when(ok, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).alias("paid_amount"))


def ads_payment_type_daily(spark: SparkSession, base: str) -> DataFrame:
    return payment_type_daily(ShopTables(spark, base).payment_log)


PAYMENT_TYPE_DAILY_SQL = """
WITH p AS (
  SELECT * FROM payment_log QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY callback_ts) = 1)
SELECT CAST(timezone('UTC', pay_ts) AS DATE) AS day, payment_type,
       COUNT(*) FILTER (WHERE status = 'success') AS success,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(DISTINCT order_id) FILTER (WHERE status = 'success') AS paid_orders,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE status = 'success'), 0) AS DECIMAL(18,2)) AS paid_amount
FROM p GROUP BY 1, 2
"""


def coupon_usage_daily(order_binlog: DataFrame) -> DataFrame:
    """Daily orders with and without a coupon, with reductions and order amount."""
    orders = with_day(first_images(order_binlog, "create_ts", "coupon_reduce", "activity_reduce", "total_amount"),
                      "create_ts")
    orders = orders.withColumn("with_coupon", F.coalesce(F.col("coupon_reduce") > 0, F.lit(False)))
    return orders.groupBy("day", "with_coupon").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.coalesce(money("coupon_reduce"), F.lit(0))).alias("coupon_reduce"),
        money_sum("activity_reduce").alias("activity_reduce"),
        money_sum("total_amount").alias("gmv"))


def ads_coupon_usage_daily(spark: SparkSession, base: str) -> DataFrame:
    return coupon_usage_daily(ShopTables(spark, base).order_binlog)


COUPON_USAGE_DAILY_SQL = """
WITH o AS (
  SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT CAST(timezone('UTC', create_ts) AS DATE) AS day, COALESCE(coupon_reduce > 0, false) AS with_coupon,
       COUNT(*) AS orders,
       CAST(SUM(COALESCE(CAST(coupon_reduce AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS coupon_reduce,
       CAST(SUM(CAST(activity_reduce AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS activity_reduce,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv
FROM o GROUP BY 1, 2
"""


# Membership levels from lowest to highest.
USER_LEVELS = ("bronze", "silver", "gold", "platinum")


def level_transitions(user_binlog: DataFrame) -> DataFrame:
    """Per UTC day of the change: users moving from one membership level to another.

    Changes are taken per user in log-position order (repeated deliveries once); a change
    whose level differs from the previous change's is a transition, unless either change is
    a delete (a re-registration after a delete starts afresh). ``direction`` is up or down by
    level order.
    """
    from pyspark.sql import Window
    changes = changes_once(user_binlog.select("user_id", "seq", "op", "op_ts", "user_level"))
    w = Window.partitionBy("user_id").orderBy("seq")
    steps = (changes.withColumn("from_level", F.lag("user_level").over(w))
             .withColumn("_prev_op", F.lag("op").over(w))
             .where((F.col("op") != "D") & (F.col("_prev_op") != "D")
                    & ~F.col("user_level").eqNullSafe(F.col("from_level"))))
    rank = F.create_map(*[x for i, lv in enumerate(USER_LEVELS) for x in (F.lit(lv), F.lit(i))])
    direction = (F.when(rank[F.col("user_level")] > rank[F.col("from_level")], "up")
                 .when(rank[F.col("user_level")] < rank[F.col("from_level")], "down").otherwise("other"))
    return (steps.withColumn("day", utc_day("op_ts"))
            .groupBy("day", "from_level", F.col("user_level").alias("to_level"), direction.alias("direction"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")))


def user_level_transitions(spark: SparkSession, base: str) -> DataFrame:
    return level_transitions(ShopTables(spark, base).user_binlog)


USER_LEVEL_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) user_id, seq, op, op_ts, user_level FROM user_binlog),
s AS (SELECT *, lag(user_level) OVER w AS from_level, lag(op) OVER w AS prev_op
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
t AS (SELECT *, CASE user_level WHEN 'bronze' THEN 0 WHEN 'silver' THEN 1 WHEN 'gold' THEN 2 WHEN 'platinum' THEN 3 END AS r1,
             CASE from_level WHEN 'bronze' THEN 0 WHEN 'silver' THEN 1 WHEN 'gold' THEN 2 WHEN 'platinum' THEN 3 END AS r0
      FROM s WHERE op <> 'D' AND prev_op <> 'D' AND user_level IS DISTINCT FROM from_level)
SELECT CAST(timezone('UTC', op_ts) AS DATE) AS day, from_level, user_level AS to_level,
       CASE WHEN r1 > r0 THEN 'up' WHEN r1 < r0 THEN 'down' ELSE 'other' END AS direction,
       COUNT(*) AS transitions, COUNT(DISTINCT user_id) AS users
FROM t GROUP BY 1, 2, 3, 4
"""
