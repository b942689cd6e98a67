"""Trade reports over orders, lines and payments: trailing amounts, day-over-day change,
payment latency, buying hours, brand shares, RFM scores, buyer demographics, cart
conversion, user profiles, page and level attribution, viewer/buyer sets and co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_DAY, money, money_sum, utc_day, utc_hour, with_payload
from tidewater.operators.changes import current_state
from tidewater.operators.dedup import first_per_key
from tidewater.operators.joins import set_membership, within_semi_join
from tidewater.operators.ranking import global_position, nearest_rank_percentiles, score_by_position
from tidewater.operators.timeline import as_of_join
from tidewater.plans.common import (
    changes_once, first_images, first_success, lines_once, log_once, with_day, with_kind,
)
from tidewater.sources.tables import ShopTables


def _orders(order_binlog: DataFrame, *cols: str) -> DataFrame:
    return first_images(order_binlog, *cols)


def trailing_order_amount(order_binlog: DataFrame, days: int = 7) -> DataFrame:
    """Per user and order day: orders and amount over the ``days`` calendar days ending that day."""
    orders = with_day(_orders(order_binlog, "user_id", "create_ts", "total_amount"), "create_ts").where(
        F.col("user_id").isNotNull())
    daily = orders.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"), money_sum("total_amount").alias("amt"))
    w = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select("user_id", "day", F.sum("n").over(w).alias("orders_7d"),
                        F.sum("amt").over(w).cast("decimal(18,2)").alias("amount_7d"))


def user_trailing_7d_gmv(spark: SparkSession, base: str) -> DataFrame:
    return trailing_order_amount(ShopTables(spark, base).order_binlog)


USER_TRAILING_7D_GMV_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
d AS (SELECT user_id, CAST(timezone('UTC', create_ts) AS DATE) AS day, COUNT(*) AS n,
             SUM(CAST(total_amount AS DECIMAL(18,2))) AS amt
      FROM o WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.day, CAST(SUM(b.n) AS BIGINT) AS orders_7d, CAST(SUM(b.amt) AS DECIMAL(18,2)) AS amount_7d
FROM d a JOIN d b ON a.user_id = b.user_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2
"""


def province_day_change(order_binlog: DataFrame) -> DataFrame:
    """Day-over-day change of order amount per province; NULL when the previous calendar day
    had no orders."""
    orders = with_day(_orders(order_binlog, "province_id", "create_ts", "total_amount"), "create_ts")
    daily = orders.groupBy("province_id", "day").agg(money_sum("total_amount").alias("gmv"))
    w = Window.partitionBy("province_id").orderBy("day")
    prev_day, prev_gmv = F.lag("day").over(w), F.lag("gmv").over(w)
    out = daily.withColumn("prev_gmv", F.when(F.datediff("day", prev_day) == 1, prev_gmv))
    return out.withColumn("change", (F.col("gmv") - F.col("prev_gmv")).cast("decimal(18,2)"))


def province_gmv_day_change(spark: SparkSession, base: str) -> DataFrame:
    return province_day_change(ShopTables(spark, base).order_binlog)


PROVINCE_GMV_DAY_CHANGE_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
d AS (SELECT province_id, CAST(timezone('UTC', create_ts) AS DATE) AS day,
             CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv FROM o GROUP BY 1, 2)
SELECT a.province_id, a.day, a.gmv, b.gmv AS prev_gmv, CAST(a.gmv - b.gmv AS DECIMAL(18,2)) AS change
FROM d a LEFT JOIN d b ON a.province_id IS NOT DISTINCT FROM b.province_id AND b.day = a.day - 1
"""


def payment_latency(order_binlog: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Daily distribution of seconds from order creation to its first successful payment.

    Percentiles are exact nearest-rank values from a distributed ranking, so a busy day is
    never gathered into one aggregation buffer.
    """
    orders = _orders(order_binlog, "create_ts")
    paid = first_success(payment_log).select("order_id", "pay_ts")
    lat = (orders.join(paid, "order_id")
           .withColumn("latency_us", F.unix_micros("pay_ts") - F.unix_micros("create_ts"))
           .withColumn("latency", F.col("latency_us") / 1e6)
           .withColumn("day", utc_day("create_ts")))
    # The mean is taken over exact integer microseconds, so it does not depend on the order
    # in which partial sums are combined.
    stats = lat.groupBy("day").agg(
        F.count(F.lit(1)).alias("paid_orders"), (F.avg("latency_us") / 1e6).alias("mean_s"),
        F.count(F.when(F.col("latency") <= 900, 1)).alias("within_15m"))
    pct = nearest_rank_percentiles(lat, ["day"], "latency", {"p50_s": "0.5", "p90_s": "0.9"})
    return stats.join(pct, "day").select("day", "paid_orders", "mean_s", "p50_s", "p90_s", "within_15m")


def payment_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return payment_latency(t.order_binlog, t.payment_log)


PAYMENT_LATENCY_STATS_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
p AS (SELECT * FROM payment_log WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pay_ts, pay_id) = 1),
l AS (SELECT CAST(timezone('UTC', o.create_ts) AS DATE) AS day, epoch_us(p.pay_ts) - epoch_us(o.create_ts) AS us,
             (epoch_us(p.pay_ts) - epoch_us(o.create_ts)) / 1e6 AS latency
      FROM o JOIN p USING (order_id)),
r AS (SELECT day, us, latency, row_number() OVER (PARTITION BY day ORDER BY latency) AS rk,
             COUNT(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, COUNT(*) AS paid_orders, AVG(us) / 1e6 AS mean_s,
       MIN(latency) FILTER (WHERE rk >= 0.5 * n) AS p50_s,
       MIN(latency) FILTER (WHERE rk >= 0.9 * n) AS p90_s,
       COUNT(*) FILTER (WHERE latency <= 900) AS within_15m
FROM r GROUP BY 1
"""


def order_heatmap(order_binlog: DataFrame) -> DataFrame:
    """Orders and amount by ISO weekday and UTC hour, with orders per contributing day."""
    orders = _orders(order_binlog, "create_ts", "total_amount").withColumn("day", utc_day("create_ts"))
    return (orders.groupBy((F.weekday("day") + 1).cast("int").alias("weekday"), utc_hour("create_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("gmv"),
                 F.count_distinct("day").alias("days"))
            .withColumn("orders_per_day", F.col("orders") / F.col("days")))


def hourly_order_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return order_heatmap(ShopTables(spark, base).order_binlog)


HOURLY_ORDER_HEATMAP_SQL = """
WITH o AS (SELECT *, timezone('UTC', create_ts) AS u FROM order_binlog
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT CAST(isodow(u) AS INTEGER) AS weekday, CAST(hour(u) AS INTEGER) AS hour, COUNT(*) AS orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv,
       COUNT(DISTINCT CAST(u AS DATE)) AS days, COUNT(*) / COUNT(DISTINCT CAST(u AS DATE)) AS orders_per_day
FROM o GROUP BY 1, 2
"""


def brand_share(order_detail: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Each brand's share of ordered amount within its third-level category, with its rank."""
    lines = lines_once(order_detail).select("sku_id", "split_total_amount").join(
        sku_dim.select("sku_id", "brand", "category3"), "sku_id")
    per = lines.groupBy("category3", "brand").agg(money_sum("split_total_amount").alias("amount"))
    cat = Window.partitionBy("category3")
    per = per.withColumn("category_amount", F.sum("amount").over(cat).cast("decimal(18,2)"))
    share = F.when(F.col("category_amount") != 0, F.col("amount").cast("double") / F.col("category_amount").cast("double"))
    rank = F.row_number().over(cat.orderBy(F.col("amount").desc(), F.col("brand").asc_nulls_last())).cast("int")
    return per.select("category3", "brand", "amount", "category_amount", share.alias("share"), rank.alias("rank"))


def brand_share_by_category(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return brand_share(t.order_detail, t.sku_dim)


BRAND_SHARE_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT ON (detail_id) * FROM order_detail),
b AS (SELECT s.category3, s.brand, CAST(SUM(CAST(l.split_total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
      FROM l JOIN sku_dim s USING (sku_id) GROUP BY 1, 2),
c AS (SELECT *, CAST(SUM(amount) OVER (PARTITION BY category3) AS DECIMAL(18,2)) AS category_amount FROM b)
SELECT category3, brand, amount, category_amount,
       CASE WHEN category_amount <> 0 THEN CAST(amount AS DOUBLE) / CAST(category_amount AS DOUBLE) END AS share,
       CAST(row_number() OVER (PARTITION BY category3 ORDER BY amount DESC, brand ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def rfm_scores(order_binlog: DataFrame, reference_day: str = "2026-03-31") -> DataFrame:
    """Recency, frequency and monetary figures per buying user with 1-5 scores by position.

    The per-user figures are checkpointed once; their count is a single number, and each
    score's exact position comes from a range-partitioned ranking, never a one-task window.
    """
    from tidewater.session import checkpoint_root
    checkpoint_root(order_binlog.sparkSession)
    orders = _orders(order_binlog, "user_id", "create_ts", "total_amount").where(F.col("user_id").isNotNull())
    users = orders.groupBy("user_id").agg(
        F.datediff(F.to_date(F.lit(reference_day)), F.max(utc_day("create_ts"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"), money_sum("total_amount").alias("monetary"))
    users = users.checkpoint()
    n = users.count()
    scored = users
    for score, order in (("r_score", [F.col("recency_days").asc(), F.col("user_id").asc()]),
                         ("f_score", [F.col("frequency").desc(), F.col("user_id").asc()]),
                         ("m_score", [F.col("monetary").desc(), F.col("user_id").asc()])):
        scored = global_position(scored, order, "_pos").withColumn(
            score, score_by_position(F.col("_pos"), F.lit(n))).drop("_pos")
    return scored.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def user_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return rfm_scores(ShopTables(spark, base).order_binlog)


USER_RFM_SCORES_SQL = """
WITH o AS (SELECT * FROM (SELECT * FROM order_binlog
                         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
           WHERE user_id IS NOT NULL),
u AS (SELECT user_id, CAST(DATE '2026-03-31' - MAX(CAST(timezone('UTC', create_ts) AS DATE)) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS monetary
      FROM o GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY recency_days, user_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY frequency DESC, user_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (row_number() OVER (ORDER BY monetary DESC, user_id) - 1) / n) AS INTEGER) AS m_score
FROM u, n
"""


def _user_changes(user_binlog: DataFrame, *cols: str) -> DataFrame:
    return changes_once(user_binlog.select("user_id", "seq", "op", "op_ts", *cols))


def _attributes_at_order(orders: DataFrame, user_binlog: DataFrame, attrs: dict[str, str]) -> DataFrame:
    """Attach the buyer's attributes from the highest-position user change committed at or
    before the order's creation; NULL when there is none or it is a delete."""
    changes = _user_changes(user_binlog, *attrs).select(
        F.col("user_id"), F.col("seq").alias("_u_seq"), F.col("op").alias("_u_op"), F.col("op_ts").alias("_u_ts"),
        *[F.col(c).alias(n) for c, n in attrs.items()])
    joined = as_of_join(orders, changes, ["user_id"], "create_ts", "_u_ts", ["_u_seq"],
                        ["_u_op", *attrs.values()], bucket_us=30 * MICROS_PER_DAY)
    live = F.coalesce(F.col("_u_op") != "D", F.lit(False))
    for n in attrs.values():
        joined = joined.withColumn(n, F.when(live, F.col(n)))
    return joined.drop("_u_op")


def demographic_gmv(order_binlog: DataFrame, user_binlog: DataFrame) -> DataFrame:
    """Order amount and buyers by the buyer's gender and age band when each order was made."""
    orders = _orders(order_binlog, "user_id", "create_ts", "total_amount")
    joined = _attributes_at_order(orders, user_binlog, {"gender": "_gender", "birthday": "_birthday"})
    day = utc_day("create_ts")
    b = F.col("_birthday")
    age = (F.year(day) - F.year(b) - F.when(
        (F.month(day) < F.month(b)) | ((F.month(day) == F.month(b)) & (F.dayofmonth(day) < F.dayofmonth(b))), 1).otherwise(0))
    band = (F.when(b.isNull(), "unknown").when(age < 18, "under_18").when(age <= 24, "18_24")
            .when(age <= 29, "25_29").when(age <= 39, "30_39").when(age <= 49, "40_49").otherwise("50_plus"))
    gender = F.when(F.col("_gender").isin("M", "F"), F.col("_gender")).otherwise("unknown")
    return joined.groupBy(gender.alias("gender"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        money_sum("total_amount").alias("gmv"))


def age_gender_gmv(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return demographic_gmv(t.order_binlog, t.user_binlog)


AGE_GENDER_GMV_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
u AS (SELECT DISTINCT ON (seq) * FROM user_binlog),
m AS (SELECT o.order_id, o.user_id, o.total_amount, CAST(timezone('UTC', o.create_ts) AS DATE) AS day,
             (SELECT CASE WHEN u.op <> 'D' THEN {'g': u.gender, 'b': u.birthday} END FROM u
              WHERE u.user_id = o.user_id AND u.op_ts <= o.create_ts ORDER BY u.seq DESC LIMIT 1) AS a
      FROM o),
x AS (SELECT *, a.g AS g, a.b AS b,
             year(day) - year(a.b) - CASE WHEN month(day) < month(a.b)
                 OR (month(day) = month(a.b) AND day(day) < day(a.b)) THEN 1 ELSE 0 END AS age FROM m)
SELECT CASE WHEN g IN ('M', 'F') THEN g ELSE 'unknown' END AS gender,
       CASE WHEN b IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age <= 24 THEN '18_24'
            WHEN age <= 29 THEN '25_29' WHEN age <= 39 THEN '30_39' WHEN age <= 49 THEN '40_49'
            ELSE '50_plus' END AS age_band,
       COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv
FROM x GROUP BY 1, 2
"""


def cart_conversion(app_log: DataFrame, order_detail: DataFrame, order_binlog: DataFrame,
                    within_seconds: int = 86400) -> DataFrame:
    """Per product: users who added it to the cart, and those who ordered it within a day of
    an add."""
    log = with_kind(log_once(app_log, "ts", "user_id", "event_type", "props")).where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != 0))
    adds = (with_payload(log.where(F.col("kind") == "action"), text=("action_id", "item_type"), ints=("item",))
            .where((F.col("action_id") == "cart_add") & (F.col("item_type") == "sku_id"))
            .select("log_id", "user_id", "ts", F.col("item").alias("sku_id"))
            .where(F.col("sku_id").isNotNull()))
    owners = _orders(order_binlog, "user_id").select("order_id", "user_id")
    bought = lines_once(order_detail).select("order_id", "sku_id", "create_ts").join(owners, "order_id")
    converted = within_semi_join(adds, bought, ["user_id", "sku_id"], "log_id", "ts", "create_ts", within_seconds)
    conv_users = converted.select("sku_id", "user_id").distinct().withColumn("_c", F.lit(1))
    per = adds.select("sku_id", "user_id").distinct().join(conv_users, ["sku_id", "user_id"], "left")
    return (per.groupBy("sku_id").agg(F.count(F.lit(1)).alias("cart_users"), F.count("_c").alias("converted_users"))
            .withColumn("rate", F.col("converted_users") / F.col("cart_users")))


def cart_to_order_conversion(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return cart_conversion(t.app_log, t.order_detail, t.order_binlog)


CART_TO_ORDER_CONVERSION_SQL = """
WITH log AS (SELECT *, CASE WHEN json_valid(props) THEN CAST(props AS JSON) END AS j FROM app_log
             QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1),
a AS (SELECT log_id, user_id, ts, TRY_CAST(j->>'$.item' AS BIGINT) AS sku_id FROM log
      WHERE lower(trim(event_type)) = 'action' AND j->>'$.action_id' = 'cart_add' AND j->>'$.item_type' = 'sku_id'
        AND ts IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0 AND TRY_CAST(j->>'$.item' AS BIGINT) IS NOT NULL),
o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
b AS (SELECT l.sku_id, l.create_ts, o.user_id FROM (SELECT DISTINCT ON (detail_id) * FROM order_detail) l
      JOIN o USING (order_id)),
c AS (SELECT DISTINCT a.sku_id, a.user_id FROM a WHERE EXISTS (
        SELECT 1 FROM b WHERE b.user_id = a.user_id AND b.sku_id = a.sku_id
          AND b.create_ts BETWEEN a.ts AND a.ts + INTERVAL 24 HOUR))
SELECT a.sku_id, COUNT(DISTINCT a.user_id) AS cart_users, COUNT(DISTINCT c.user_id) AS converted_users,
       COUNT(DISTINCT c.user_id) / COUNT(DISTINCT a.user_id) AS rate
FROM a LEFT JOIN c ON a.sku_id = c.sku_id AND a.user_id = c.user_id GROUP BY 1
"""


def profile_wide(user_binlog: DataFrame, order_binlog: DataFrame, app_log: DataFrame) -> DataFrame:
    """One row per current user: attributes, order history and last activity."""
    users = current_state(user_binlog, ["user_id"], "seq").select(
        "user_id", "user_level", "province_id", "gender",
        F.lower(F.trim(F.col("email"))).alias("email_norm"), F.col("create_ts").alias("register_ts"))
    orders = (_orders(order_binlog, "user_id", "create_ts", "total_amount").where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("gmv"),
                                      F.min("create_ts").alias("first_order_ts"), F.max("create_ts").alias("last_order_ts")))
    active = (log_once(app_log, "ts", "user_id").where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max("ts").alias("last_active_ts")))
    return (users.join(orders, "user_id", "left").join(active, "user_id", "left")
            .select("user_id", "user_level", "province_id", "gender", "email_norm", "register_ts",
                    F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("gmv", F.lit(0).cast("decimal(18,2)")).alias("gmv"),
                    "first_order_ts", "last_order_ts", "last_active_ts"))


def user_profile_wide(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return profile_wide(t.user_binlog, t.order_binlog, t.app_log)


USER_PROFILE_WIDE_SQL = """
WITH u AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM user_binlog)
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1),
o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
os AS (SELECT user_id, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv,
              MIN(create_ts) AS first_order_ts, MAX(create_ts) AS last_order_ts FROM o GROUP BY 1),
la AS (SELECT user_id, MAX(ts) AS last_active_ts FROM (
        SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
      WHERE ts IS NOT NULL GROUP BY 1)
SELECT u.user_id, u.user_level, u.province_id, u.gender, lower(trim(u.email)) AS email_norm,
       u.create_ts AS register_ts, COALESCE(os.orders, 0) AS orders,
       CAST(COALESCE(os.gmv, 0) AS DECIMAL(18,2)) AS gmv, os.first_order_ts, os.last_order_ts, la.last_active_ts
FROM u LEFT JOIN os USING (user_id) LEFT JOIN la USING (user_id) WHERE u.op <> 'D'
"""


def last_page_before_order(order_binlog: DataFrame, app_log: DataFrame) -> DataFrame:
    """Each order with the buyer's last page view at or before the order's creation."""
    orders = _orders(order_binlog, "user_id", "create_ts").select("order_id", "user_id", "create_ts")
    views = (with_kind(log_once(app_log, "ts", "user_id", "event_type", "page_id"))
             .where((F.col("kind") == "page") & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", F.col("log_id").alias("last_log_id"), F.col("page_id").alias("last_page_id"),
                     F.col("ts").alias("last_page_ts")))
    return as_of_join(orders, views, ["user_id"], "create_ts", "last_page_ts", ["last_page_ts", "last_log_id"],
                      ["last_log_id", "last_page_id", "last_page_ts"])


def order_last_page_attribution(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return last_page_before_order(t.order_binlog, t.app_log)


ORDER_LAST_PAGE_ATTRIBUTION_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
v AS (SELECT * FROM (SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
      WHERE lower(trim(event_type)) = 'page' AND ts IS NOT NULL AND user_id IS NOT NULL),
m AS (SELECT o.order_id, o.user_id, o.create_ts,
             (SELECT {'id': v.log_id, 'p': v.page_id, 't': v.ts} FROM v
              WHERE v.user_id = o.user_id AND v.ts <= o.create_ts ORDER BY v.ts DESC, v.log_id DESC LIMIT 1) AS x
      FROM o)
SELECT order_id, user_id, create_ts, x.id AS last_log_id, x.p AS last_page_id, x.t AS last_page_ts FROM m
"""


def level_at_order(order_binlog: DataFrame, user_binlog: DataFrame) -> DataFrame:
    """Each order with the buyer's level and province as they stood when it was created."""
    orders = _orders(order_binlog, "user_id", "create_ts", "province_id").select(
        "order_id", "user_id", "create_ts", F.col("province_id").alias("order_province_id"))
    out = _attributes_at_order(orders, user_binlog, {"user_level": "user_level", "province_id": "user_province_id"})
    return out.select("order_id", "user_id", "create_ts", "user_level", "user_province_id", "order_province_id")


def user_level_at_order(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return level_at_order(t.order_binlog, t.user_binlog)


USER_LEVEL_AT_ORDER_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
u AS (SELECT DISTINCT ON (seq) * FROM user_binlog),
m AS (SELECT o.order_id, o.user_id, o.create_ts, o.province_id AS order_province_id,
             (SELECT CASE WHEN u.op <> 'D' THEN {'l': u.user_level, 'p': u.province_id} END FROM u
              WHERE u.user_id = o.user_id AND u.op_ts <= o.create_ts ORDER BY u.seq DESC LIMIT 1) AS a
      FROM o)
SELECT order_id, user_id, create_ts, a.l AS user_level, a.p AS user_province_id, order_province_id FROM m
"""


def viewers_and_buyers(app_log: DataFrame, order_binlog: DataFrame) -> DataFrame:
    """Per user and day: viewed product pages, bought, or both."""
    viewers = (with_day(with_kind(log_once(app_log, "ts", "user_id", "event_type", "page_id")))
               .where((F.col("kind") == "page") & (F.col("page_id") == "good_detail") & F.col("ts").isNotNull()
                      & F.col("user_id").isNotNull() & (F.col("user_id") != 0)))
    buyers = with_day(_orders(order_binlog, "user_id", "create_ts"), "create_ts").where(F.col("user_id").isNotNull())
    return set_membership(viewers, buyers, ["user_id", "day"], labels=("both", "view_only", "buy_only"))


def viewers_vs_buyers_sets(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return viewers_and_buyers(t.app_log, t.order_binlog)


VIEWERS_VS_BUYERS_SETS_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM (
             SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
           WHERE lower(trim(event_type)) = 'page' AND page_id = 'good_detail' AND ts IS NOT NULL
             AND user_id IS NOT NULL AND user_id <> 0),
b AS (SELECT DISTINCT user_id, CAST(timezone('UTC', create_ts) AS DATE) AS day FROM (
        SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
      WHERE user_id IS NOT NULL)
SELECT user_id, day, 'both' AS membership FROM (SELECT * FROM v INTERSECT SELECT * FROM b)
UNION ALL SELECT user_id, day, 'view_only' FROM (SELECT * FROM v EXCEPT SELECT * FROM b)
UNION ALL SELECT user_id, day, 'buy_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM v)
"""


#: Products of a basket that one task pairs with the rest of it.
BASKET_SLICE = 200


def co_purchase_pairs(order_detail: DataFrame, min_together: int = 2, basket_slice: int = BASKET_SLICE) -> DataFrame:
    """Pairs of products bought together in at least ``min_together`` orders, with support
    and confidence in both directions.

    A product in fewer than ``min_together`` orders cannot be in a reported pair, so such
    products are dropped first (the a-priori rule). A basket's products are dealt by their hash
    into slices of about ``basket_slice``, and each slice meets the whole basket in a task of its own,
    so a large basket is spread over many tasks; pairs are counted before they are shuffled.
    """
    baskets = lines_once(order_detail).select("order_id", "sku_id").distinct()
    per_sku = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_sku.where(F.col("orders") >= min_together)
    kept = baskets.join(frequent.select("sku_id"), "sku_id", "left_semi")
    slices = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / basket_slice).alias("slices"))
    kept = kept.join(slices, "order_id")
    sliced = kept.select("order_id", F.col("sku_id").alias("sku_a"), F.pmod(F.xxhash64("sku_id"), "slices").alias("slice"))
    whole = kept.select("order_id", F.col("sku_id").alias("sku_b"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    pairs = (sliced.join(whole, ["order_id", "slice"]).where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_together))
    fa = frequent.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("orders_a"))
    fb = frequent.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("orders_b"))
    return (pairs.join(fa, "sku_a").join(fb, "sku_b")
            .select("sku_a", "sku_b", "together", "orders_a", "orders_b",
                    (F.col("together") / F.col("orders_a")).alias("confidence_ab"),
                    (F.col("together") / F.col("orders_b")).alias("confidence_ba")))


def sku_co_purchase_pairs(spark: SparkSession, base: str) -> DataFrame:
    return co_purchase_pairs(ShopTables(spark, base).order_detail)


SKU_CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_detail),
s AS (SELECT sku_id, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT p.sku_a, p.sku_b, p.together, sa.orders AS orders_a, sb.orders AS orders_b,
       p.together / sa.orders AS confidence_ab, p.together / sb.orders AS confidence_ba
FROM p JOIN s sa ON sa.sku_id = p.sku_a JOIN s sb ON sb.sku_id = p.sku_b
"""


def fulfillment_stats(order_binlog: DataFrame) -> DataFrame:
    """Per order creation day: orders, how many were ever shipped and finished, and the hours
    from creation to the first shipped change (mean and exact median) and from the first
    shipped to the first finished change (mean)."""
    changes = order_binlog.select("order_id", "order_status", "op_ts")
    created = first_images(order_binlog, "create_ts").select("order_id", "create_ts")
    reached = changes.groupBy("order_id").agg(
        F.min(F.when(F.col("order_status") == "shipped", F.col("op_ts"))).alias("shipped_ts"),
        F.min(F.when(F.col("order_status") == "finished", F.col("op_ts"))).alias("finished_ts"))
    per = (created.join(reached, "order_id", "left").withColumn("day", utc_day("create_ts"))
           .withColumn("ship_us", F.unix_micros("shipped_ts") - F.unix_micros("create_ts"))
           .withColumn("deliver_us", F.unix_micros("finished_ts") - F.unix_micros("shipped_ts"))
           .withColumn("ship_hours", F.col("ship_us") / 3.6e9))
    stats = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped_ts").alias("shipped"),
        F.count("finished_ts").alias("finished"), (F.avg("ship_us") / 3.6e9).alias("mean_ship_hours"),
        (F.avg("deliver_us") / 3.6e9).alias("mean_deliver_hours"))
    median = nearest_rank_percentiles(per.where(F.col("ship_hours").isNotNull()), ["day"], "ship_hours",
                                      {"p50_ship_hours": "0.5"})
    return stats.join(median, "day", "left").select(
        "day", "orders", "shipped", "finished", "mean_ship_hours", "p50_ship_hours", "mean_deliver_hours")


def order_fulfillment_stats(spark: SparkSession, base: str) -> DataFrame:
    return fulfillment_stats(ShopTables(spark, base).order_binlog)


ORDER_FULFILLMENT_STATS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_binlog),
o AS (SELECT order_id, create_ts FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
r AS (SELECT order_id, MIN(op_ts) FILTER (WHERE order_status = 'shipped') AS s,
             MIN(op_ts) FILTER (WHERE order_status = 'finished') AS f FROM c GROUP BY 1),
p AS (SELECT CAST(timezone('UTC', o.create_ts) AS DATE) AS day, r.s, r.f,
             epoch_us(r.s) - epoch_us(o.create_ts) AS ship_us, epoch_us(r.f) - epoch_us(r.s) AS deliver_us
      FROM o LEFT JOIN r USING (order_id)),
m AS (SELECT day, ship_us / 3.6e9 AS h, row_number() OVER (PARTITION BY day ORDER BY ship_us) AS rk,
             COUNT(*) OVER (PARTITION BY day) AS n FROM p WHERE ship_us IS NOT NULL),
md AS (SELECT day, MIN(h) FILTER (WHERE rk >= 0.5 * n) AS p50_ship_hours FROM m GROUP BY 1)
SELECT p.day, COUNT(*) AS orders, COUNT(s) AS shipped, COUNT(f) AS finished,
       AVG(ship_us) / 3.6e9 AS mean_ship_hours, ANY_VALUE(md.p50_ship_hours) AS p50_ship_hours,
       AVG(deliver_us) / 3.6e9 AS mean_deliver_hours
FROM p LEFT JOIN md USING (day) GROUP BY p.day
"""


def refund_rate_by_category(order_detail: DataFrame, order_binlog: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Per top-level category: orders containing it, those ever refunding or refunded, and the
    refund rate. Lines whose product is missing from the dimension are left out."""
    refunded = (order_binlog.select("order_id", "order_status")
                .groupBy("order_id").agg(F.max(F.col("order_status").isin("refunding", "refunded").cast("int"))
                                         .alias("_refunded")))
    cats = (lines_once(order_detail).select("order_id", "sku_id").join(sku_dim.select("sku_id", "category1"), "sku_id")
            .select("category1", "order_id").distinct())
    per = cats.join(refunded, "order_id", "left")
    return (per.groupBy("category1").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_refunded"), F.lit(0)).cast("long").alias("refunded"))
        .withColumn("refund_rate", F.col("refunded") / F.col("orders")))


def category_refund_rate(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return refund_rate_by_category(t.order_detail, t.order_binlog, t.sku_dim)


CATEGORY_REFUND_RATE_SQL = """
WITH rf AS (SELECT DISTINCT order_id FROM order_binlog WHERE order_status IN ('refunding', 'refunded')),
c AS (SELECT DISTINCT s.category1, l.order_id FROM (SELECT DISTINCT ON (detail_id) * FROM order_detail) l
      JOIN sku_dim s USING (sku_id))
SELECT category1, COUNT(*) AS orders, COUNT(rf.order_id) AS refunded, COUNT(rf.order_id) / COUNT(*) AS refund_rate
FROM c LEFT JOIN rf USING (order_id) GROUP BY 1
"""


def promotion_figures(order_detail: DataFrame, order_binlog: DataFrame) -> DataFrame:
    """Per promotion: orders, quantity, amount, reductions, buyers, first-time buyers and refunded orders.

    A first-time buyer's very first order, promoted or not, has a line of the promotion. Lines whose
    order is missing from the change log count in orders, quantity and amounts.
    """
    lines = lines_once(order_detail).where("source_type = 'promotion'").groupBy("source_id", "order_id").agg(
        F.sum("sku_num").alias("quantity"), money_sum("split_total_amount").alias("amount"),
        F.sum(F.coalesce(money("split_activity_amount"), F.lit(0)) + F.coalesce(money("split_coupon_amount"), F.lit(0))).alias("reductions"))
    created = _orders(order_binlog, "user_id", "create_ts")
    first = first_per_key(created.where("user_id is not null"), ["user_id"], [F.col("create_ts"), F.col("order_id")]).select(
        "order_id", F.lit(True).alias("is_first"))
    refunded = order_binlog.where(F.col("order_status").isin("refunding", "refunded")).select(
        "order_id", F.lit(True).alias("is_refunded")).distinct()
    orders = lines.join(created.select("order_id", "user_id"), "order_id", "left").join(first, "order_id", "left").join(
        refunded, "order_id", "left")
    return orders.groupBy(F.col("source_id").alias("promotion_id")).agg(
        F.count("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("amount", "reductions")],
        F.count_distinct("user_id").alias("buyers"), F.count_if("is_first").alias("new_buyers"),
        F.count_if("is_refunded").alias("refunded_orders"))


def promotion_results(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return promotion_figures(t.order_detail, t.order_binlog)


PROMOTION_RESULTS_SQL = """
WITH l AS (SELECT DISTINCT ON (detail_id) * FROM order_detail),
o AS (SELECT order_id, user_id, create_ts FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
f AS (SELECT order_id FROM o WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_ts, order_id) = 1),
r AS (SELECT DISTINCT order_id FROM order_binlog WHERE order_status IN ('refunding', 'refunded'))
SELECT source_id AS promotion_id, COUNT(DISTINCT l.order_id) AS orders, CAST(COALESCE(SUM(sku_num), 0) AS BIGINT) AS quantity,
       CAST(SUM(COALESCE(CAST(split_total_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS amount,
       CAST(SUM(COALESCE(CAST(split_activity_amount AS DECIMAL(18,2)), 0)
                + COALESCE(CAST(split_coupon_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS reductions,
       COUNT(DISTINCT o.user_id) AS buyers, COUNT(DISTINCT CASE WHEN f.order_id IS NOT NULL THEN o.user_id END) AS new_buyers,
       COUNT(DISTINCT r.order_id) AS refunded_orders
FROM l LEFT JOIN o USING (order_id) LEFT JOIN f USING (order_id) LEFT JOIN r USING (order_id)
WHERE source_type = 'promotion' GROUP BY 1
"""
