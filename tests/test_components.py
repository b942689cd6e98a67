from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.plans.identity import identity_components


def test_a_long_chain_is_one_component(spark):
    n = 5000
    chain = spark.range(1, n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain, "a", "b")
    assert found.count() == n
    assert found.select("component").distinct().collect()[0][0] == 1


def test_nulls_loops_and_repeats(spark):
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None), (7, 6)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b")
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (6, 6), (7, 6)]
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_devices_chained_through_shared_users(spark):
    links = [(f"d{i}", u) for i in range(300) for u in (i + 10, i + 11)]
    found = identity_components(spark.createDataFrame(links, "device_id string, user_id bigint"))
    assert found.select("identity_id", "component_users", "component_devices").distinct().collect() == [(10, 301, 300)]
    assert found.count() == 300
