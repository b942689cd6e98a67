"""Closing the books: what was paid, returned and due per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import money, money_sum
from tidewater.operators.dedup import first_per_key
from tidewater.session import run_folder
from tidewater.sources.files import write_partitioned
from tidewater.sources.tables import ShopTables

OWING = ("paid", "shipped", "finished")


def settle_orders(order_binlog: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Per order its payments against what its latest state makes due, and the outcome.

    A payment counts once, by its first callback, and only if that reports success. Orders known to only one
    side are settled too; payments without an order id stay together as one row, so no money is lost.
    """
    first = first_per_key(payment_log, ["pay_id"], [F.col("callback_ts"), *map(F.col, payment_log.columns)])
    payments = first.where("status = 'success'").select("order_id", money("amount").alias("amount"))
    latest = order_binlog.groupBy("order_id").agg(F.max_by(F.struct("order_status", "total_amount"), "seq").alias("latest"))
    # One shuffle for both sides, and orders and payments without each other need no outer join.
    both = payments.select("order_id", "amount", F.lit(None).cast(latest.schema["latest"].dataType).alias("latest")).unionByName(
        latest.withColumn("amount", F.lit(None).cast("decimal(18,2)")).withColumn("known", F.lit(True)), allowMissingColumns=True)
    sums = both.groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.count(F.when(F.col("known").isNull(), 1)).alias("payments"),
        F.coalesce(money_sum("amount"), F.lit(0).cast("decimal(18,2)")).alias("paid"))
    nothing = F.lit(0).cast("decimal(18,2)")
    status = F.col("latest.order_status")
    amounts = sums.select(
        "order_id", status.alias("order_status"), "payments", "paid",
        F.when(status == "refunded", F.col("paid")).otherwise(nothing).alias("returned"),
        F.coalesce(F.when(status.isin(*OWING), money("latest.total_amount")), nothing).alias("due"))
    balance = (F.col("paid") - F.col("returned") - F.col("due")).cast("decimal(18,2)")
    return amounts.withColumn("balance", balance).withColumn(
        "outcome", F.when(F.col("balance") > 0, "overpaid").when(F.col("balance") < 0, "underpaid").otherwise("settled"))


def write_settlement(settled: DataFrame, path: str) -> None:
    """Write settled orders to ``path``/open=false and those that need somebody's attention to ``path``/open=true."""
    write_partitioned(settled.withColumn("open", F.col("outcome") != "settled"), path, ["open"])


def payment_settlement(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    path = run_folder(spark, "settlement")
    write_settlement(settle_orders(t.order_binlog, t.payment_log), path)
    return spark.read.parquet(path).drop("open")


PAYMENT_SETTLEMENT_SQL = """
WITH p AS (
  SELECT order_id, COUNT(*) AS payments, coalesce(SUM(CAST(amount AS DECIMAL(18,2))), 0) AS paid
  FROM (SELECT * FROM payment_log QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY callback_ts, order_id NULLS FIRST,
        user_id NULLS FIRST, trade_no NULLS FIRST, payment_type NULLS FIRST, amount NULLS FIRST, status NULLS FIRST, pay_ts NULLS FIRST) = 1)
  WHERE status = 'success' GROUP BY 1),
o AS (SELECT order_id, order_status, CAST(total_amount AS DECIMAL(18,2)) AS total FROM order_binlog
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
b AS (SELECT coalesce(o.order_id, p.order_id) AS order_id, order_status, coalesce(payments, 0) AS payments, coalesce(paid, 0) AS paid,
             CASE WHEN order_status = 'refunded' THEN coalesce(paid, 0) ELSE 0 END AS returned,
             CASE WHEN order_status IN ('paid', 'shipped', 'finished') THEN coalesce(total, 0) ELSE 0 END AS due
      FROM o FULL JOIN p ON o.order_id IS NOT DISTINCT FROM p.order_id)
SELECT order_id, order_status, payments, CAST(paid AS DECIMAL(18,2)) AS paid, CAST(returned AS DECIMAL(18,2)) AS returned,
       CAST(due AS DECIMAL(18,2)) AS due, CAST(paid - returned - due AS DECIMAL(18,2)) AS balance,
       CASE WHEN paid - returned > due THEN 'overpaid' WHEN paid - returned < due THEN 'underpaid' ELSE 'settled' END AS outcome
FROM b
"""
