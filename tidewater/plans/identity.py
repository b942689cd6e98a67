"""Identity resolution: devices and accounts seen together form one identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import checkpoint_root
from tidewater.sources.tables import ShopTables


def device_user_links(app_log: DataFrame) -> DataFrame:
    """Distinct (device, user) pairs of rows that carry both a device and a known user."""
    return (app_log.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != 0))
            .select("device_id", "user_id").distinct())


def identity_components(links: DataFrame) -> DataFrame:
    """Connected components of the device-user graph, labelled by their smallest user id.

    Users sort before devices as graph nodes, by id, so a component's smallest node is that user.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    nodes = links.select(F.concat(F.lit("device "), "device_id").alias("device"),
                         F.concat(F.lit(" user "), F.lpad(F.col("user_id").cast("string"), 20, "0")).alias("user"))
    found = connected_components(nodes, "device", "user").withColumn(
        "identity_id", F.substring("component", 7, 20).cast("long"))
    is_user = F.col("node").startswith(" user ")
    sizes = found.groupBy("identity_id").agg(F.count_if(is_user).alias("component_users"),
                                             F.count_if(~is_user).alias("component_devices"))
    return found.where(~is_user).join(sizes, "identity_id").select(
        F.expr("substring(node, 8)").alias("device_id"), "identity_id", "component_users", "component_devices")


def device_user_identity_graph(spark: SparkSession, base: str) -> DataFrame:
    return identity_components(device_user_links(ShopTables(spark, base).app_log))
