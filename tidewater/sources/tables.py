"""Declared schemas of the shop's raw sources and readers for them.

Every raw source is read with its declared schema, never an inferred one, so a malformed
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the raw sources, in column order.
SCHEMAS: dict[str, str] = {
    "app_log": (
        "log_id BIGINT, device_id STRING, user_id BIGINT, event_type STRING, page_id STRING, "
        "last_page_id STRING, ts TIMESTAMP, recv_ts TIMESTAMP, channel STRING, "
        "app_version STRING, os STRING, is_new INT, props STRING"
    ),
    "order_binlog": (
        "order_id BIGINT, seq BIGINT, op STRING, op_ts TIMESTAMP, user_id BIGINT, "
        "province_id INT, order_status STRING, original_amount DOUBLE, activity_reduce DOUBLE, "
        "coupon_reduce DOUBLE, freight_fee DOUBLE, total_amount DOUBLE, payment_way STRING, "
        "consignee STRING, consignee_tel STRING, delivery_address STRING, create_ts TIMESTAMP"
    ),
    "order_detail": (
        "detail_id BIGINT, order_id BIGINT, sku_id BIGINT, sku_name STRING, order_price DOUBLE, "
        "sku_num INT, create_ts TIMESTAMP, source_type STRING, source_id BIGINT, "
        "split_total_amount DOUBLE, split_activity_amount DOUBLE, split_coupon_amount DOUBLE"
    ),
    "payment_log": (
        "pay_id BIGINT, order_id BIGINT, user_id BIGINT, trade_no STRING, payment_type STRING, "
        "amount DOUBLE, status STRING, pay_ts TIMESTAMP, callback_ts TIMESTAMP"
    ),
    "user_binlog": (
        "user_id BIGINT, seq BIGINT, op STRING, op_ts TIMESTAMP, login_name STRING, "
        "nick_name STRING, real_name STRING, phone_num STRING, email STRING, gender STRING, "
        "birthday DATE, user_level STRING, province_id INT, create_ts TIMESTAMP"
    ),
    "sku_dim": (
        "sku_id BIGINT, spu_id BIGINT, sku_name STRING, brand STRING, category1 STRING, "
        "category2 STRING, category3 STRING, price DOUBLE, weight_kg DOUBLE, is_sale BOOLEAN, "
        "create_ts TIMESTAMP"
    ),
    "province_dim": (
        "province_id INT, province_name STRING, area_code STRING, iso_code STRING, "
        "region_id INT, region_name STRING"
    ),
}

# Arrival-time column of each raw source, used to load sources by the day they arrived.
ARRIVAL_COLUMN = {
    "app_log": "recv_ts",
    "order_binlog": "op_ts",
    "order_detail": "create_ts",
    "payment_log": "callback_ts",
    "user_binlog": "op_ts",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    """Location of a raw source under ``base``: one Parquet dataset per source."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw source ``name`` from ``base`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class ShopTables:
    """Lazy access to the raw sources under one base path: ``ShopTables(spark, base).app_log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
