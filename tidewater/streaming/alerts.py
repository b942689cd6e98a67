"""Order changes sent to every team whose alert rule they meet.

The rules are rows of a table: a route and a condition, a SQL expression over an order change. Every
batch reads them anew, so a team adds a rule by adding a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import first_per_key
from tidewater.session import run_folder
from tidewater.streaming.io import BatchTable, run_available, source_stream

DEFAULT_ROUTE = "default"
RULE_SCHEMA = "route STRING, condition STRING"
ROUTED_SCHEMA = "seq BIGINT, order_id BIGINT, route STRING, op_ts TIMESTAMP, order_status STRING, total_amount DOUBLE"

#: The shop's rules, with which a new table of rules begins.
SHOP_RULES = [
    ("large", "total_amount >= 2000"),
    ("reduced", "10 * (coalesce(cast(activity_reduce as decimal(18,2)), 0) + coalesce(cast(coupon_reduce as decimal(18,2)), 0))"
                " >= 3 * cast(original_amount as decimal(18,2))"),
    ("refund", "order_status in ('refunding', 'refunded')"),
    ("deleted", "op = 'D'"),
]


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per change and route it meets a condition of, or one for the default route.

    All conditions are tested in one pass over the changes. A NULL condition isn't met.
    """
    met = [F.when(F.expr(rule.condition), F.lit(rule.route)) for rule in rules.distinct().collect()]
    routes = F.array_distinct(F.filter(F.array(*met), lambda r: r.isNotNull())) if met else F.array().cast("array<string>")
    return changes.withColumn("route", F.explode(F.when(F.size(routes) > 0, routes).otherwise(F.array(F.lit(DEFAULT_ROUTE)))))


def alert_routes(spark: SparkSession, stream: DataFrame, rules_path: str, folder: str) -> DataFrame:
    """Write every route's changes to a folder of its own; a redelivered change counts once."""
    routed = BatchTable(spark, f"{folder}/routed", ROUTED_SCHEMA, partition_by=["route"])

    def send(df: DataFrame, batch_id: int) -> None:
        rules = spark.read.schema(RULE_SCHEMA).parquet(rules_path)
        routed.write(route_changes(df.dropDuplicates(["seq"]), rules), batch_id)

    run_available(stream.writeStream.foreachBatch(send), f"{folder}/checkpoint")
    once = first_per_key(routed.rows(spark), ["seq", "route"], ["batch_id"])
    return once.select("seq", "order_id", "route", "op_ts", "order_status", "total_amount")


def rt_order_alert_routes(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    folder = run_folder(spark, "rt_order_alert_routes")
    spark.createDataFrame(SHOP_RULES, RULE_SCHEMA).write.parquet(f"{folder}/rules")
    return alert_routes(spark, source_stream(spark, base, "order_binlog", max_files), f"{folder}/rules", folder)


ORDER_ALERT_ROUTES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) *, CAST(original_amount AS DECIMAL(18,2)) AS o,
                  COALESCE(CAST(activity_reduce AS DECIMAL(18,2)), 0) + COALESCE(CAST(coupon_reduce AS DECIMAL(18,2)), 0) AS r FROM order_binlog),
m AS (SELECT *, list_filter([CASE WHEN total_amount >= 2000 THEN 'large' END, CASE WHEN 10 * r >= 3 * o THEN 'reduced' END,
                             CASE WHEN order_status IN ('refunding', 'refunded') THEN 'refund' END, CASE WHEN op = 'D' THEN 'deleted' END],
                            lambda x: x IS NOT NULL) AS met FROM c)
SELECT seq, order_id, unnest(CASE WHEN len(met) > 0 THEN met ELSE ['default'] END) AS route, op_ts, order_status, total_amount FROM m
"""
