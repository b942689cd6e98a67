"""Erasure of deleted users' personal data from the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import last_per_key
from tidewater.session import run_folder
from tidewater.sources.tables import ShopTables

ORDER_DETAILS = ("consignee", "consignee_tel", "delivery_address")
USER_DETAILS = ("login_name", "nick_name", "real_name", "phone_num", "email", "birthday")


def deleted_users(user_binlog: DataFrame) -> DataFrame:
    """Users whose latest change is a delete; who came back after one is not among them."""
    return last_per_key(user_binlog.select("user_id", "seq", "op"), ["user_id"], [F.col("seq")]).where("op = 'D'").select("user_id")


def without_details(history: DataFrame, key: str, erased: DataFrame, details: tuple[str, ...]) -> DataFrame:
    """Every row of ``history``, with ``details`` set to NULL where its ``key`` is in ``erased``."""
    marked = history.join(erased.select(key, F.lit(True).alias("_erased")).distinct(), key, "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in details else F.col(c) for c in history.columns])


def erase_users(user_binlog: DataFrame, order_binlog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The user and the order history without personal data of deleted users.

    An order counts as theirs, in all its rows, if any of its rows names them.
    """
    users = deleted_users(user_binlog)
    theirs = order_binlog.select("user_id", "order_id").join(users, "user_id", "left_semi")
    return (without_details(user_binlog, "user_id", users, USER_DETAILS),
            without_details(order_binlog, "order_id", theirs, ORDER_DETAILS))


def erase_deleted_users(spark: SparkSession, base: str) -> DataFrame:
    """Write both histories anew and return the order history as written."""
    shop, folder = ShopTables(spark, base), run_folder(spark, "erase_deleted_users")
    users, orders = erase_users(shop.user_binlog, shop.order_binlog)
    users.write.parquet(f"{folder}/user_binlog.parquet")
    orders.write.parquet(f"{folder}/order_binlog.parquet")
    return ShopTables(spark, folder).order_binlog


ERASE_DELETED_USERS_SQL = """
WITH d AS (SELECT user_id FROM user_binlog QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1 AND op = 'D'),
e AS (SELECT DISTINCT order_id FROM order_binlog WHERE user_id IN (SELECT user_id FROM d))
SELECT * REPLACE (CASE WHEN order_id NOT IN (FROM e) THEN consignee END AS consignee,
                  CASE WHEN order_id NOT IN (FROM e) THEN consignee_tel END AS consignee_tel,
                  CASE WHEN order_id NOT IN (FROM e) THEN delivery_address END AS delivery_address) FROM order_binlog
"""
