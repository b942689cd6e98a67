"""Product recommendations for every active user, learned from views, carts and orders.

Candidates are the products a user looked at and the best sellers that the user hasn't bought yet.
A logistic regression weighs them: it learns from the week before the cutoff which candidates of
that time were then ordered. So the order of views against popularity follows the shop's own data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_DAY, event_kind, known_user, with_payload
from tidewater.operators.ranking import first_k, global_position
from tidewater.plans.common import first_images, lines_once, log_once
from tidewater.session import checkpoint_root
from tidewater.sources.tables import ShopTables

FEATURES = ("popularity", "views", "carts", "days_since_view", "category_share")


def _before(ts: str, day: dt.date):
    return F.col(ts) < F.to_timestamp(F.lit(f"{day.isoformat()} 00:00:00+00:00"))


def product_interest(app_log: DataFrame) -> DataFrame:
    """What known users did with products: user_id, sku_id, ts and whether it was a cart add."""
    log = log_once(app_log, "ts", "user_id", "event_type", "props").withColumns(
        {"user_id": known_user(), "kind": event_kind()}).where("user_id is not null and kind in ('page', 'action')")
    seen = with_payload(log, text=("item_type", "action_id"), ints=("item",)).where("item_type = 'sku_id' and item is not null")
    return seen.select("user_id", F.col("item").alias("sku_id"), "ts",
                       F.col("action_id").eqNullSafe("cart_add").cast("int").alias("cart"))


def best_sellers(bought: DataFrame, products: DataFrame) -> DataFrame:
    """All products on sale by their number of buyers, best first, numbered from 1 in ``place``."""
    buyers = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("buyers"))
    ranked = products.join(buyers, "sku_id", "left").na.fill(0, ["buyers"])
    return global_position(ranked, [F.desc("buyers"), F.col("sku_id")], "place")


def candidates(users: DataFrame, interest: DataFrame, lines: DataFrame, products: DataFrame, day: dt.date, k: int) -> DataFrame:
    """Per user at least ``k`` products on sale and not bought before ``day`` (all, if fewer), with features.

    A user who bought n products is offered the k + n best sellers, so k remain whatever was bought.
    """
    interest, bought = interest.where(_before("ts", day)), lines.where(_before("create_ts", day)).select("user_id", "sku_id").distinct()
    ranked = best_sellers(bought, products)
    depth = users.join(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id", "left")
    top = depth.select("user_id", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(0)) + k)).alias("place"))
    end = F.unix_micros(F.to_timestamp(F.lit(f"{day.isoformat()} 00:00:00+00:00")))
    seen = interest.groupBy("user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("cart").alias("carts"),
        ((end - F.unix_micros(F.max("ts"))) / MICROS_PER_DAY).alias("days"))
    offered = (top.join(ranked.select("place", "sku_id"), "place").select("user_id", "sku_id")
               .unionByName(seen.select("user_id", "sku_id")).distinct().join(bought, ["user_id", "sku_id"], "left_anti"))
    liked = seen.join(products, "sku_id").groupBy("user_id", "category3").agg(F.sum("views").alias("liked"))
    every = seen.groupBy("user_id").agg(F.sum("views").alias("every"))
    return (offered.join(users, "user_id").join(ranked, "sku_id").join(seen, ["user_id", "sku_id"], "left")
            .join(liked, ["user_id", "category3"], "left").join(every, "user_id", "left")
            .select("user_id", "sku_id", F.log1p(F.col("buyers").cast("double")).alias("popularity"),
                    F.log1p(F.coalesce("views", F.lit(0)).cast("double")).alias("views"),
                    F.log1p(F.coalesce("carts", F.lit(0)).cast("double")).alias("carts"),
                    F.least(F.coalesce("days", F.lit(60.0)), F.lit(60.0)).alias("days_since_view"),
                    F.coalesce(F.col("liked") / F.col("every"), F.lit(0.0)).alias("category_share")))


def recommendations(app_log: DataFrame, order_binlog: DataFrame, order_detail: DataFrame, sku_dim: DataFrame,
                    cutoff: str = "2026-03-24", k: int = 10, learn_days: int = 7) -> DataFrame:
    """The ``k`` products that each user active before ``cutoff`` is most likely to order next.

    Only products on sale that the user hasn't ordered yet are offered. Nothing at or after the cutoff
    informs the result. A user without views gets best sellers. Ties go to the smaller sku_id. If nobody
    ordered in the days to learn from, popularity alone decides.
    """
    checkpoint_root(app_log.sparkSession)
    day = dt.date.fromisoformat(cutoff)
    start = day - dt.timedelta(days=learn_days)
    products = sku_dim.where("is_sale").select("sku_id", "category3")
    orders = first_images(order_binlog, "user_id", "create_ts").withColumn("user_id", known_user()).where(
        F.col("user_id").isNotNull() & _before("create_ts", day))
    lines = (lines_once(order_detail).select("order_id", "sku_id").join(orders.select("order_id", "user_id", "create_ts"), "order_id")
             .groupBy("user_id", "sku_id").agg(F.min("create_ts").alias("create_ts")).checkpoint())
    interest = product_interest(app_log).where(_before("ts", day)).checkpoint()
    seen = app_log.where(_before("ts", day)).select(known_user().alias("user_id")).where("user_id is not null")
    users = seen.unionByName(orders.select("user_id")).distinct().checkpoint()

    bought_next = lines.where(~_before("create_ts", start)).select("user_id", "sku_id", F.lit(1.0).alias("ordered"))
    buyers = bought_next.select("user_id").distinct()
    examples = candidates(buyers, interest, lines, products, start, k).join(bought_next, ["user_id", "sku_id"], "left").na.fill(
        0.0, ["ordered"]).checkpoint()
    offered = candidates(users, interest, lines, products, day, k)
    if examples.select("ordered").distinct().count() == 2:
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                                 LogisticRegression(labelCol="ordered", regParam=0.001, maxIter=50)]).fit(examples)
        scored = model.transform(offered).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = offered.withColumn("score", F.col("popularity"))
    return first_k(scored.select("user_id", "sku_id", "score"), ["user_id"], [F.desc("score"), F.col("sku_id")], k).select(
        "user_id", "rank", "sku_id")


def sku_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return recommendations(t.app_log, t.order_binlog, t.order_detail, t.sku_dim)
