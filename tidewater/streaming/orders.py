"""Real-time jobs over the order, user and payment change streams: current-state upserts,
per-minute order amount, payment matching and timeouts, running totals with retraction and
the day's cumulative curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import money, utc_day
from tidewater.operators.dedup import first_per_key, last_per_key
from tidewater.session import run_folder
from tidewater.sources.tables import SCHEMAS, ShopTables
from tidewater.streaming.io import BatchTable, run_available, source_stream

ORDER_COLUMNS = [c.split()[0] for c in SCHEMAS["order_binlog"].split(", ")]
USER_COLUMNS = [c.split()[0] for c in SCHEMAS["user_binlog"].split(", ")]


# ---------------------------------------------------------------- current-state upserts

def upsert_changes(spark: SparkSession, stream: DataFrame, key: str, folder: str, schema: str) -> BatchTable:
    """Upsert a change stream into a table keyed by ``key`` where the highest ``seq`` wins
    whenever it arrives. Each batch lands only its own winners (tombstones included), so a
    late older change can never revive a deleted key, and a retried batch rewrites its own
    folder only."""
    table = BatchTable(spark, f"{folder}/changes", schema)

    def winners(df: DataFrame, batch_id: int) -> DataFrame:
        return last_per_key(df, [key], [F.col("seq")])

    run_available(stream.writeStream.foreachBatch(table.writer(winners)), f"{folder}/checkpoint")
    return table


def current_rows(spark: SparkSession, table: BatchTable, key: str, columns: list[str]) -> DataFrame:
    """The live rows of an upserted table: the highest ``seq`` per key unless it is a delete."""
    cur = table.latest(spark, [key], [F.col("seq").desc()])
    return cur.where(F.col("op") != "D").select(*[c for c in columns if c != "op"])


def rt_order_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "rt_order_state_upsert")
    table = upsert_changes(spark, source_stream(spark, base, "order_binlog"), "order_id", folder,
                           SCHEMAS["order_binlog"])
    return current_rows(spark, table, "order_id", ORDER_COLUMNS)


def rt_user_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    folder = run_folder(spark, "rt_user_state_upsert")
    table = upsert_changes(spark, source_stream(spark, base, "user_binlog"), "user_id", folder,
                           SCHEMAS["user_binlog"])
    return current_rows(spark, table, "user_id", USER_COLUMNS)


ORDER_STATE_UPSERT_SQL = """
SELECT * EXCLUDE (op) FROM (SELECT DISTINCT ON (seq) * FROM order_binlog)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1 AND op <> 'D'
"""

USER_STATE_UPSERT_SQL = """
SELECT * EXCLUDE (op) FROM (SELECT DISTINCT ON (seq) * FROM user_binlog)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1 AND op <> 'D'
"""


# ---------------------------------------------------------------- per-minute new orders

CREATED_SCHEMA = ("order_id BIGINT, seq BIGINT, user_id BIGINT, province_id INT, create_ts TIMESTAMP, "
                  "total_amount DOUBLE")


def created_orders(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Each order once, from its insert row with the lowest ``seq``, however late or often it arrives.

    A batch lands one slim row per order it brings; the row that counts is picked on read, so
    neither the split into batches nor a clock far ahead can drop an order."""
    table = BatchTable(spark, f"{folder}/created", CREATED_SCHEMA)

    def inserts(df: DataFrame, batch_id: int) -> DataFrame:
        return first_per_key(df.where(F.col("op") == "I"), ["order_id"], [F.col("seq")])

    run_available(stream.writeStream.foreachBatch(table.writer(inserts)), f"{folder}/created_checkpoint")
    return table.latest(spark, ["order_id"], [F.col("seq"), F.col("batch_id")]).drop("batch_id")


def gmv_minute(created: DataFrame, province_dim: DataFrame) -> DataFrame:
    """Per minute and province: new orders, distinct buyers and amount."""
    windows = (created.groupBy(F.window("create_ts", "1 minute").start.alias("window_start"), "province_id", "user_id")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("total_amount")).alias("gmv"))
               .groupBy("window_start", "province_id")
               .agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
                    F.sum("gmv").cast("decimal(18,2)").alias("gmv")))
    return windows.join(province_dim.select("province_id", "province_name"), "province_id", "left").select(
        "window_start", "province_id", "province_name", "orders", "buyers", "gmv")


def rt_gmv_minute(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    created = created_orders(spark, source_stream(spark, base, "order_binlog", max_files), run_folder(spark, "rt_gmv_minute"))
    return gmv_minute(created, ShopTables(spark, base).province_dim)


GMV_MINUTE_SQL = """
WITH o AS (SELECT * FROM order_binlog WHERE op = 'I'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT to_timestamp((epoch_us(create_ts) // 60000000) * 60) AS window_start, o.province_id, p.province_name,
       COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv
FROM o LEFT JOIN province_dim p ON o.province_id = p.province_id GROUP BY 1, 2, 3
"""


def cumulative_today(created: DataFrame) -> DataFrame:
    """Per UTC day and minute with new orders: orders and amount accumulated since midnight.

    The curve is a running sum over the minutes of each day (at most 1,440 rows per day)."""
    minutes = (created.groupBy(F.window("create_ts", "1 minute").end.alias("minute_end"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("total_amount")).cast("decimal(18,2)").alias("gmv"))
               .withColumn("day", utc_day(F.col("minute_end") - F.expr("INTERVAL 1 MINUTE"))))
    w = Window.partitionBy("day").orderBy("minute_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return minutes.select("day", "minute_end", F.sum("orders").over(w).alias("orders_so_far"),
                          F.sum(F.coalesce("gmv", F.lit(0))).over(w).cast("decimal(18,2)").alias("gmv_so_far"))


def rt_gmv_cumulative_today(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return cumulative_today(created_orders(spark, source_stream(spark, base, "order_binlog", max_files),
                                           run_folder(spark, "rt_gmv_cumulative_today")))


GMV_CUMULATIVE_TODAY_SQL = """
WITH o AS (SELECT * FROM order_binlog WHERE op = 'I'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
m AS (SELECT epoch_us(create_ts) // 60000000 AS mi, COUNT(*) AS n,
             SUM(COALESCE(CAST(total_amount AS DECIMAL(18,2)), 0)) AS g FROM o GROUP BY 1)
SELECT CAST(to_timestamp(mi * 60) AT TIME ZONE 'UTC' AS DATE) AS day, to_timestamp(mi * 60 + 60) AS minute_end,
       CAST(SUM(n) OVER w AS BIGINT) AS orders_so_far, CAST(SUM(g) OVER w AS DECIMAL(18,2)) AS gmv_so_far
FROM m WINDOW w AS (PARTITION BY mi // 1440 ORDER BY mi ROWS UNBOUNDED PRECEDING)
"""


# ---------------------------------------------------------------- running totals with retraction

STATE_SCHEMA = ("order_id BIGINT, seq BIGINT, op STRING, order_status STRING, total_amount DOUBLE, "
                "has_insert BOOLEAN, i_province_id INT, i_total_amount DOUBLE")


def merge_order_state(old: DataFrame, changes: DataFrame) -> DataFrame:
    """New state of the orders a batch touches: the highest ``seq`` change so far decides
    op, status and amount; the insert row, whenever it arrives, fixes the creation image."""
    top = last_per_key(changes, ["order_id"], [F.col("seq")]).select(
        "order_id", *[F.col(c).alias(f"b_{c}") for c in ("seq", "op", "order_status", "total_amount")])
    ins = first_per_key(changes.where(F.col("op") == "I"), ["order_id"], [F.col("seq")]).select(
        "order_id", F.col("province_id").alias("n_province"), F.col("total_amount").alias("n_total"),
        F.lit(True).alias("_ins"))
    o = old.select("order_id", *[F.col(c).alias(f"o_{c}") for c in
                                 ("seq", "op", "order_status", "total_amount", "has_insert", "i_province_id", "i_total_amount")])
    j = top.join(o, "order_id", "left").join(ins, "order_id", "left").na.fill(False, ["_ins"])
    take_new = F.col("o_seq").isNull() | (F.col("b_seq") > F.col("o_seq"))
    keep_old_insert = F.coalesce(F.col("o_has_insert"), F.lit(False))
    return j.select(
        "order_id",
        *[F.when(take_new, F.col(f"b_{c}")).otherwise(F.col(f"o_{c}")).alias(c)
          for c in ("seq", "op", "order_status", "total_amount")],
        (keep_old_insert | F.col("_ins")).alias("has_insert"),
        F.when(keep_old_insert, F.col("o_i_province_id")).otherwise(F.col("n_province")).alias("i_province_id"),
        F.when(keep_old_insert, F.col("o_i_total_amount")).otherwise(F.col("n_total")).alias("i_total_amount"))


def retracting_totals(spark: SparkSession, stream: DataFrame, folder: str, group: str, group_type: str,
                      amount: str, needs_insert: bool) -> DataFrame:
    """Totals per ``group`` over the current state of every order, kept current per batch.

    Each batch merges its changes into the order state and lands, per group, the new minus
    the old contribution of the orders it touched. The sums of those differences go to
    ``totals``, one current row per group, so an order that leaves a status or is deleted is retracted from its old
    group. A retried batch reads only the state of lower batch ids and rewrites its folders.
    """
    state = BatchTable(spark, f"{folder}/orders", STATE_SCHEMA)
    schema = f"{group} {group_type}, orders BIGINT, amount DECIMAL(28,2), cancelled BIGINT"
    deltas = BatchTable(spark, f"{folder}/deltas", schema)
    current = BatchTable(spark, f"{folder}/totals", schema)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(group).agg(*[F.sum(c).alias(c) for c in ("orders", "amount", "cancelled")])

    def contributions(st: DataFrame) -> DataFrame:
        live = st.where(F.col("op") != "D")
        if needs_insert:
            live = live.where(F.col("has_insert"))
        return live.groupBy(group).agg(
            F.count(F.lit(1)).alias("orders"), F.sum(money(amount)).alias("amount"),
            F.count(F.when(F.col("order_status") == "cancelled", 1)).alias("cancelled"))

    def land(df: DataFrame, batch_id: int) -> None:
        changes = (df.select("order_id", "seq", "op", "order_status", "total_amount", "province_id")
                   .dropDuplicates(["seq"]))
        touched = changes.select("order_id").distinct()
        old = (state.latest(spark, ["order_id"], [F.col("batch_id").desc()], before_batch=batch_id)
               .join(touched, "order_id", "left_semi").drop("batch_id").persist())
        new = merge_order_state(old, changes).persist()
        state.write(new, batch_id)
        neg = contributions(old).select(group, *[(-F.col(c)).alias(c) for c in ("orders", "amount", "cancelled")])
        deltas.write(summed(contributions(new).unionByName(neg)), batch_id)
        current.write(summed(deltas.rows(spark, before_batch=batch_id + 1)), batch_id)
        old.unpersist()
        new.unpersist()

    run_available(stream.writeStream.foreachBatch(land), f"{folder}/checkpoint")
    totals = current.latest(spark, [group], [F.col("batch_id").desc()])
    return totals.withColumn("amount", F.col("amount").cast("decimal(18,2)")).where("orders > 0").drop("batch_id")


def rt_province_gmv_running(spark: SparkSession, base: str) -> DataFrame:
    """Running orders, amount (of the insert rows) and currently cancelled orders per province."""
    totals = retracting_totals(spark, source_stream(spark, base, "order_binlog"), run_folder(spark, "rt_province_gmv_running"),
                               "i_province_id", "INT", "i_total_amount", needs_insert=True)
    return totals.select(F.col("i_province_id").alias("province_id"), "orders", F.col("amount").alias("gmv"), "cancelled")


PROVINCE_GMV_RUNNING_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_binlog),
cur AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
i AS (SELECT * FROM c WHERE op = 'I' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT i.province_id, COUNT(*) AS orders, CAST(SUM(CAST(i.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS gmv,
       COUNT(*) FILTER (WHERE cur.order_status = 'cancelled') AS cancelled
FROM cur JOIN i USING (order_id) WHERE cur.op <> 'D' GROUP BY 1
"""


def rt_order_status_board(spark: SparkSession, base: str) -> DataFrame:
    """Current number of orders and amount per status over live orders."""
    totals = retracting_totals(spark, source_stream(spark, base, "order_binlog"), run_folder(spark, "rt_order_status_board"),
                               "order_status", "STRING", "total_amount", needs_insert=False)
    return totals.select("order_status", "orders", "amount")


ORDER_STATUS_BOARD_SQL = """
WITH cur AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM order_binlog)
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_status, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM cur WHERE op <> 'D' GROUP BY 1
"""


# ---------------------------------------------------------------- payments within 15 minutes

PAY_WINDOW_SECONDS = 900
PAYMENT_SCHEMA = "pay_id BIGINT, order_id BIGINT, pay_ts TIMESTAMP, amount DOUBLE, callback_ts TIMESTAMP"


def successful_payments(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Each successful payment once, from its first callback, whenever that arrives."""
    table = BatchTable(spark, f"{folder}/payments", PAYMENT_SCHEMA)
    first = [F.col("callback_ts").asc_nulls_last(), F.col("pay_ts"), F.col("amount"), F.col("order_id")]

    def successes(df: DataFrame, batch_id: int) -> DataFrame:
        return first_per_key(df.where(F.col("status") == "success"), ["pay_id"], first)

    run_available(stream.writeStream.foreachBatch(table.writer(successes)), f"{folder}/payments_checkpoint")
    return table.latest(spark, ["pay_id"], first).drop("batch_id")


def order_payment_pairs(created: DataFrame, payments: DataFrame) -> DataFrame:
    """Created orders left-joined to their payments with ``create_ts <= pay_ts <= create_ts + 15 minutes``."""
    paid = payments.select("order_id", "pay_id", "pay_ts", F.col("amount").alias("pay_amount")).alias("p")
    deadline = F.col("o.create_ts") + F.expr(f"INTERVAL {PAY_WINDOW_SECONDS} SECONDS")
    within = (F.col("o.order_id") == F.col("p.order_id")) & F.col("p.pay_ts").between(F.col("o.create_ts"), deadline)
    return created.alias("o").join(paid, within, "left").select("o.*", "pay_id", "pay_ts", "pay_amount")


def payment_match(created: DataFrame, payments: DataFrame) -> DataFrame:
    """Each created order with its earliest matching payment (then smallest pay id), or none."""
    best = first_per_key(order_payment_pairs(created, payments), ["order_id"],
                         [F.col("pay_ts").asc_nulls_last(), F.col("pay_id").asc_nulls_last()])
    secs = F.floor((F.unix_micros("pay_ts") - F.unix_micros("create_ts")) / 1_000_000).cast("long")
    return best.select("order_id", "user_id", "create_ts", "total_amount", "pay_id", "pay_ts", "pay_amount",
                       secs.alias("pay_seconds"))


def payment_timeouts(created: DataFrame, payments: DataFrame) -> DataFrame:
    """Created orders with no successful payment within 15 minutes of creation."""
    return order_payment_pairs(created, payments).where(F.col("pay_ts").isNull()).select(
        "order_id", "user_id", "province_id", "create_ts",
        (F.col("create_ts") + F.expr(f"INTERVAL {PAY_WINDOW_SECONDS} SECONDS")).alias("deadline"), "total_amount")


def _landed(spark: SparkSession, base: str, job: str, max_files: int | None) -> tuple[DataFrame, DataFrame]:
    folder = run_folder(spark, job)
    return (created_orders(spark, source_stream(spark, base, "order_binlog", max_files), folder),
            successful_payments(spark, source_stream(spark, base, "payment_log", max_files), folder))


def rt_payment_match(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return payment_match(*_landed(spark, base, "rt_payment_match", max_files))


def rt_order_timeout(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return payment_timeouts(*_landed(spark, base, "rt_order_timeout", max_files))


PAYMENT_MATCH_SQL = """
WITH o AS (SELECT * FROM order_binlog WHERE op = 'I'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
p AS (SELECT * FROM payment_log WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY callback_ts) = 1),
m AS (SELECT o.order_id, o.user_id, o.create_ts, o.total_amount, p.pay_id, p.pay_ts, p.amount AS pay_amount
      FROM o LEFT JOIN p ON p.order_id = o.order_id AND p.pay_ts BETWEEN o.create_ts AND o.create_ts + INTERVAL 15 MINUTE
      QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.pay_ts NULLS LAST, p.pay_id NULLS LAST) = 1)
SELECT *, CAST(floor((epoch_us(pay_ts) - epoch_us(create_ts)) / 1000000) AS BIGINT) AS pay_seconds FROM m
"""

ORDER_TIMEOUT_SQL = """
WITH o AS (SELECT * FROM order_binlog WHERE op = 'I'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT order_id, user_id, province_id, create_ts, create_ts + INTERVAL 15 MINUTE AS deadline, total_amount
FROM o WHERE NOT EXISTS (SELECT 1 FROM payment_log p WHERE p.order_id = o.order_id AND p.status = 'success'
                         AND p.pay_ts BETWEEN o.create_ts AND o.create_ts + INTERVAL 15 MINUTE)
"""


# ---------------------------------------------------------------- payments divided over order lines

LINE_SCHEMA = "detail_id BIGINT, order_id BIGINT, sku_id BIGINT, split_total_amount DOUBLE"


def payment_shares(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's payment divided over its lines to the cent, in proportion to their amounts.

    ``payments`` holds one row per order, ``lines`` one per line. Shares are rounded half up in whole
    cents; the line with the largest id takes what the others leave, so they add up exactly. A payment
    without lines stays whole, in one row without a line.
    """
    def cents(c: str) -> Column:
        return (F.coalesce(money(c), F.lit(0)) * 100).cast("decimal(18,0)")

    weighed = lines.select("order_id", "detail_id", "sku_id", cents("split_total_amount").alias("weight"))
    per_order = weighed.groupBy("order_id").agg(F.sum("weight").cast("decimal(18,0)").alias("total"), F.max("detail_id").alias("last"))
    paid = payments.select("order_id", "pay_id", "pay_ts", cents("amount").alias("paid")).join(per_order, "order_id", "left")
    share = F.when(F.col("total") != 0, F.expr("(2 * paid * weight + total) div (2 * total)")).otherwise(0)
    rows = paid.join(weighed, "order_id", "left").withColumn("share", share)
    others = rows.where("detail_id <> last").groupBy("order_id").agg(F.sum("share").alias("taken"))
    rest = F.col("paid") - F.coalesce("taken", F.lit(0))
    cents_due = F.when(F.col("detail_id") != F.col("last"), F.col("share")).otherwise(rest)
    return rows.join(others, "order_id", "left").select(
        "order_id", "pay_id", "pay_ts", "detail_id", "sku_id", (cents_due.cast("decimal(18,2)") / 100).cast("decimal(18,2)").alias("paid_share"))


def split_payments(spark: SparkSession, payments: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """``payment_shares`` over two streams. Both sides land and meet on read, so a further line
    or an earlier payment corrects the shares of its order whenever it arrives."""
    paid = BatchTable(spark, f"{folder}/payments", PAYMENT_SCHEMA)
    bought = BatchTable(spark, f"{folder}/lines", LINE_SCHEMA)
    first = [F.col("pay_ts"), F.col("pay_id"), F.col("amount")]
    run_available(payments.writeStream.foreachBatch(paid.writer(
        lambda df, _: first_per_key(df.where("status = 'success'"), ["order_id"], first))), f"{folder}/payments_checkpoint")
    run_available(lines.writeStream.foreachBatch(bought.writer(lambda df, _: df.dropDuplicates(["detail_id"]))),
                  f"{folder}/lines_checkpoint")
    return payment_shares(paid.latest(spark, ["order_id"], first), bought.rows(spark).dropDuplicates(["detail_id"]))


def rt_payment_split(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return split_payments(spark, source_stream(spark, base, "payment_log", max_files),
                          source_stream(spark, base, "order_detail", max_files), run_folder(spark, "rt_payment_split"))


PAYMENT_SPLIT_SQL = """
WITH p AS (SELECT order_id, pay_id, pay_ts, CAST(round(amount * 100) AS HUGEINT) AS a FROM payment_log WHERE status = 'success'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pay_ts, pay_id, amount) = 1),
l AS (SELECT DISTINCT ON (detail_id) detail_id, order_id, sku_id,
             CAST(round(COALESCE(split_total_amount, 0) * 100) AS HUGEINT) AS w FROM order_detail),
s AS (SELECT p.*, l.detail_id, l.sku_id, w, SUM(w) OVER o AS t, MAX(l.detail_id) OVER o AS last
      FROM p LEFT JOIN l USING (order_id) WINDOW o AS (PARTITION BY order_id)),
c AS (SELECT *, CASE WHEN detail_id = last OR detail_id IS NULL OR t = 0 THEN 0
                     ELSE CAST((2 * a * w + t) // (2 * t) AS HUGEINT) END AS part FROM s)
SELECT order_id, pay_id, pay_ts, detail_id, sku_id,
       CAST(CAST(CASE WHEN detail_id = last OR detail_id IS NULL THEN a - SUM(part) OVER (PARTITION BY order_id)
                      ELSE part END AS DECIMAL(18,2)) / 100 AS DECIMAL(18,2)) AS paid_share FROM c
"""
