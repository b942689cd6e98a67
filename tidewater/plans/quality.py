"""Data-quality jobs: amount reconciliation, payment mismatches, broken references, change
validation, lossless format round trips and snapshot merges of the order change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidewater.functions.columns import money
from tidewater.operators.changes import current_state, merge_snapshot
from tidewater.operators.rules import validate
from tidewater.plans.common import changes_once, first_images, lines_once, payments_once
from tidewater.session import run_folder
from tidewater.sources.files import read_format, write_format, write_partitioned
from tidewater.sources.tables import SCHEMAS, ShopTables


def amount_consistency(order_binlog: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Orders whose line shares do not add up to the order's amounts, in exact cents."""
    orders = first_images(order_binlog, "total_amount", "freight_fee", "activity_reduce", "coupon_reduce")
    lines = lines_once(order_detail).groupBy("order_id").agg(
        F.sum(money("split_total_amount")).alias("lines_total"),
        F.sum(money("split_activity_amount")).alias("lines_activity"),
        F.sum(F.coalesce(money("split_coupon_amount"), F.lit(0))).alias("lines_coupon"),
        F.count(F.lit(1)).alias("line_count"))
    j = orders.join(lines, "order_id")
    differs = (~F.col("lines_total").eqNullSafe(money("total_amount") - money("freight_fee"))
               | ~F.col("lines_activity").eqNullSafe(money("activity_reduce"))
               | ~F.col("lines_coupon").eqNullSafe(F.coalesce(money("coupon_reduce"), F.lit(0))))
    return j.where(differs).select(
        "order_id", money("total_amount").alias("total_amount"), money("freight_fee").alias("freight_fee"),
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("lines_total", "lines_activity", "lines_coupon")],
        "line_count")


def order_amount_consistency(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return amount_consistency(t.order_binlog, t.order_detail)


ORDER_AMOUNT_CONSISTENCY_SQL = """
WITH o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
l AS (SELECT order_id, SUM(CAST(split_total_amount AS DECIMAL(18,2))) AS lt,
             SUM(CAST(split_activity_amount AS DECIMAL(18,2))) AS la,
             SUM(COALESCE(CAST(split_coupon_amount AS DECIMAL(18,2)), 0)) AS lc, COUNT(*) AS line_count
      FROM (SELECT DISTINCT ON (detail_id) * FROM order_detail) GROUP BY 1)
SELECT o.order_id, CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(o.freight_fee AS DECIMAL(18,2)) AS freight_fee, CAST(lt AS DECIMAL(18,2)) AS lines_total,
       CAST(la AS DECIMAL(18,2)) AS lines_activity, CAST(lc AS DECIMAL(18,2)) AS lines_coupon, line_count
FROM o JOIN l USING (order_id)
WHERE lt IS DISTINCT FROM CAST(o.total_amount AS DECIMAL(18,2)) - CAST(o.freight_fee AS DECIMAL(18,2))
   OR la IS DISTINCT FROM CAST(o.activity_reduce AS DECIMAL(18,2))
   OR lc IS DISTINCT FROM COALESCE(CAST(o.coupon_reduce AS DECIMAL(18,2)), 0)
"""


def amount_mismatch(payment_log: DataFrame, order_binlog: DataFrame) -> DataFrame:
    """Successful payments whose amount differs from the order total, in exact cents."""
    pays = payments_once(payment_log.where(F.col("status") == "success"), "order_id", "amount", "pay_ts")
    orders = first_images(order_binlog, "total_amount").select("order_id", "total_amount")
    j = pays.join(orders, "order_id")
    return (j.where(~money("amount").eqNullSafe(money("total_amount")))
            .select("pay_id", "order_id", money("amount").alias("amount"), money("total_amount").alias("total_amount"),
                    (money("amount") - money("total_amount")).cast("decimal(18,2)").alias("difference"), "pay_ts"))


def payment_amount_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return amount_mismatch(t.payment_log, t.order_binlog)


PAYMENT_AMOUNT_MISMATCH_SQL = """
WITH p AS (SELECT * FROM payment_log WHERE status = 'success'
           QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY callback_ts) = 1),
o AS (SELECT * FROM order_binlog QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT p.pay_id, p.order_id, CAST(p.amount AS DECIMAL(18,2)) AS amount,
       CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST(p.amount AS DECIMAL(18,2)) - CAST(o.total_amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS difference,
       p.pay_ts
FROM p JOIN o USING (order_id)
WHERE CAST(p.amount AS DECIMAL(18,2)) IS DISTINCT FROM CAST(o.total_amount AS DECIMAL(18,2))
"""


def orphan_references(order_detail: DataFrame, order_binlog: DataFrame, payment_log: DataFrame,
                      sku_dim: DataFrame) -> DataFrame:
    """Broken references between lines, orders, payments and products, one row per check and id."""
    lines = lines_once(order_detail).select("detail_id", "order_id", "sku_id")
    order_ids = order_binlog.select("order_id").distinct()
    live = current_state(order_binlog.select("order_id", "seq", "op"), ["order_id"], "seq")
    pays = payments_once(payment_log, "order_id").select("pay_id", "order_id")
    checks = [
        lines.join(order_ids, "order_id", "left_anti").select(
            F.lit("line_without_order").alias("check_name"), F.col("detail_id").alias("id"), "order_id"),
        lines.join(sku_dim.select("sku_id"), "sku_id", "left_anti").select(
            F.lit("line_without_sku").alias("check_name"), F.col("detail_id").alias("id"), "order_id"),
        live.join(lines.select("order_id").distinct(), "order_id", "left_anti").select(
            F.lit("order_without_line").alias("check_name"), F.col("order_id").alias("id"), "order_id"),
        pays.join(order_ids, "order_id", "left_anti").select(
            F.lit("payment_without_order").alias("check_name"), F.col("pay_id").alias("id"), "order_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_reference_check(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return orphan_references(t.order_detail, t.order_binlog, t.payment_log, t.sku_dim)


ORPHAN_REFERENCE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT ON (detail_id) * FROM order_detail),
cur AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM order_binlog)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
p AS (SELECT * FROM payment_log QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY callback_ts) = 1)
SELECT 'line_without_order' AS check_name, detail_id AS id, order_id FROM l
WHERE order_id NOT IN (SELECT order_id FROM order_binlog)
UNION ALL
SELECT 'line_without_sku', detail_id, order_id FROM l WHERE sku_id NOT IN (SELECT sku_id FROM sku_dim)
UNION ALL
SELECT 'order_without_line', order_id, order_id FROM cur
WHERE op <> 'D' AND order_id NOT IN (SELECT order_id FROM order_detail)
UNION ALL
SELECT 'payment_without_order', pay_id, order_id FROM p WHERE order_id NOT IN (SELECT order_id FROM order_binlog)
"""

# Integrity rules of an order change, in reporting order, each failing when false or NULL.
ORDER_STATUSES = ("created", "paid", "cancelled", "shipped", "finished", "refunding", "refunded")
PAID_STATUSES = ("paid", "shipped", "finished", "refunding", "refunded")
ORDER_OPS = ("I", "U", "D")
AMOUNT_COLUMNS = ("original_amount", "activity_reduce", "coupon_reduce", "freight_fee", "total_amount")


def order_change_rules() -> list[tuple[str, "F.Column"]]:
    """(name, condition) of each integrity rule; a rule passes only when its condition is true."""
    balance = (money("original_amount") - money("activity_reduce") - F.coalesce(money("coupon_reduce"), F.lit(0))
               + money("freight_fee"))
    nonneg = F.col("total_amount").isNotNull()
    for c in AMOUNT_COLUMNS:
        nonneg = nonneg & (F.col(c).isNull() | (F.col(c) >= 0))
    return [
        ("op_valid", F.col("op").isin(*ORDER_OPS)),
        ("status_valid", F.col("order_status").isin(*ORDER_STATUSES)),
        ("amount_balanced", money("total_amount") == balance),
        ("amount_nonnegative", nonneg),
        ("time_order", F.col("create_ts") <= F.col("op_ts")),
        ("paid_has_way", ~F.col("order_status").isin(*PAID_STATUSES) | F.col("payment_way").isNotNull()),
    ]


def validate_changes(order_binlog: DataFrame) -> DataFrame:
    """Every change with ``failed_rules`` (names of failed rules in rule order) and ``valid``."""
    return validate(order_binlog, order_change_rules())


def validate_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Validate every change and write valid and rejected rows, in one pass, to the separate
    outputs ``outcome=valid`` and ``outcome=rejected``; return every input row's outcome,
    read back from both outputs."""
    checked = validate_changes(ShopTables(spark, base).order_binlog)
    folder = run_folder(spark, "validate_order_changes")
    outcome = F.when(F.col("valid"), "valid").otherwise("rejected")
    write_partitioned(checked.withColumn("outcome", outcome).drop("valid"), folder, ["outcome"])
    schema = checked.drop("valid").schema.add("outcome", "string")
    back = spark.read.schema(schema).parquet(folder)
    valid = back.where(F.col("outcome") == "valid").select(
        "order_id", "seq", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("failed_rules"))
    rejected = back.where(F.col("outcome") == "rejected").select(
        "order_id", "seq", F.lit(False).alias("valid"), "failed_rules")
    return valid.unionByName(rejected)


VALIDATE_ORDER_CHANGES_SQL = """
WITH c AS (
  SELECT order_id, seq, list_filter([
    CASE WHEN NOT COALESCE(op IN ('I', 'U', 'D'), false) THEN 'op_valid' END,
    CASE WHEN NOT COALESCE(order_status IN ('created', 'paid', 'cancelled', 'shipped', 'finished', 'refunding', 'refunded'), false) THEN 'status_valid' END,
    CASE WHEN NOT COALESCE(CAST(total_amount AS DECIMAL(18,2)) = CAST(original_amount AS DECIMAL(18,2))
         - CAST(activity_reduce AS DECIMAL(18,2)) - COALESCE(CAST(coupon_reduce AS DECIMAL(18,2)), 0)
         + CAST(freight_fee AS DECIMAL(18,2)), false) THEN 'amount_balanced' END,
    CASE WHEN NOT COALESCE(total_amount IS NOT NULL AND COALESCE(original_amount >= 0, true)
         AND COALESCE(activity_reduce >= 0, true) AND COALESCE(coupon_reduce >= 0, true)
         AND COALESCE(freight_fee >= 0, true) AND COALESCE(total_amount >= 0, true), false) THEN 'amount_nonnegative' END,
    CASE WHEN NOT COALESCE(create_ts <= op_ts, false) THEN 'time_order' END,
    CASE WHEN NOT COALESCE(order_status NOT IN ('paid', 'shipped', 'finished', 'refunding', 'refunded')
         OR payment_way IS NOT NULL, false) THEN 'paid_has_way' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM order_binlog)
SELECT order_id, seq, len(failed_rules) = 0 AS valid, failed_rules FROM c
"""

# Formats of the round trip, in reporting order.
ROUNDTRIP_FORMATS = ("parquet", "orc", "csv", "json")


def _row_key(df: DataFrame) -> "F.Column":
    """A canonical text of a whole row: every column, NULLs kept, timestamps as microseconds."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "timestamp":
            c = F.unix_micros(c)
        parts.append(c.alias(f.name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def format_roundtrip(spark: SparkSession, df: DataFrame, schema: str, folder: str) -> DataFrame:
    """Write ``df`` in every format, read each back under ``schema`` and count rows read back
    and input rows without an identical row read back (matched one to one)."""
    want = df.groupBy(_row_key(df).alias("k")).agg(F.count(F.lit(1)).alias("n_in"))
    results = []
    for fmt in ROUNDTRIP_FORMATS:
        path = f"{folder}/{fmt}"
        write_format(df, path, fmt)
        back = read_format(spark, path, fmt, schema)
        got = back.groupBy(_row_key(back).alias("k")).agg(F.count(F.lit(1)).alias("n_out"))
        cmp = want.join(got, "k", "full")
        results.append(cmp.agg(
            F.coalesce(F.sum("n_out"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.greatest(F.col("n_in") - F.coalesce("n_out", F.lit(0)), F.lit(0))), F.lit(0))
            .cast("long").alias("mismatched"))
            .select(F.lit(fmt).alias("format"), "rows", "mismatched"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def file_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return format_roundtrip(spark, t.order_binlog, SCHEMAS["order_binlog"], run_folder(spark, "file_format_roundtrip"))


FILE_FORMAT_ROUNDTRIP_SQL = """
SELECT f AS format, (SELECT COUNT(*) FROM order_binlog) AS rows, CAST(0 AS BIGINT) AS mismatched
FROM (VALUES ('parquet'), ('orc'), ('csv'), ('json')) t(f)
"""


def snapshot_merge(spark: SparkSession, order_binlog: DataFrame, cutoff: str, folder: str) -> DataFrame:
    """Merge the changes committed from ``cutoff`` on into the snapshot as of ``cutoff``.

    The snapshot (highest log position per order before the cutoff, deletes kept as
    tombstones) is written first; the merged snapshot goes to a new folder, never over the
    one being read, and is returned from there.
    """
    cols = ["order_id", "seq", "op", "order_status", "total_amount", "op_ts"]
    changes = changes_once(order_binlog.select(*cols))
    cut = F.to_timestamp(F.lit(cutoff + " 00:00:00+00:00"))
    before = current_state(changes.where(F.col("op_ts") < cut), ["order_id"], "seq", keep_tombstones=True)
    before.write.parquet(f"{folder}/snapshot_before")
    snapshot = spark.read.parquet(f"{folder}/snapshot_before")
    merged = merge_snapshot(snapshot, changes.where(F.col("op_ts") >= cut), ["order_id"], "seq")
    merged.withColumn("is_deleted", F.col("op") == "D").write.parquet(f"{folder}/snapshot_after")
    return spark.read.parquet(f"{folder}/snapshot_after").select(*cols, "is_deleted")


def order_snapshot_merge(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return snapshot_merge(spark, t.order_binlog, "2026-03-16", run_folder(spark, "order_snapshot_merge"))


ORDER_SNAPSHOT_MERGE_SQL = """
SELECT order_id, seq, op, order_status, total_amount, op_ts, op = 'D' AS is_deleted
FROM (SELECT DISTINCT ON (seq) * FROM order_binlog)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
"""


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank strings and about how many distinct values, in one pass.

    The distinct count has a standard error of 1 %."""
    def figures(column: StructField) -> Column:
        value = F.col(column.name)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        blanks = F.count_if(value.rlike(r"(?U)^\s*$")) if column.dataType == StringType() else F.lit(0).cast("long")
        return F.struct(F.lit(name).alias("table_name"), F.lit(column.name).alias("column_name"), F.count("*").alias("rows"),
                        F.count_if(value.isNull()).alias("nulls"), blanks.alias("blanks"),
                        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14)).alias("distinct_values"))
    return table.agg(F.array(*map(figures, table.schema)).alias("columns")).select(F.inline("columns"))


def raw_table_profile(spark: SparkSession, base: str) -> DataFrame:
    shop = ShopTables(spark, base)
    return reduce(DataFrame.unionByName, [profile_columns(getattr(shop, name), name) for name in SCHEMAS])
