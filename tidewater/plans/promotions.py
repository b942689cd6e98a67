"""What promotions meant to members: time spent at each level while they ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import overlap_join
from tidewater.plans.common import changes_once

BUCKET_SECONDS = 5 * 86_400


def level_spans(user_binlog: DataFrame) -> DataFrame:
    """The time from each change of a user to the next, with the level it sets; deletes set none."""
    following = F.lead("op_ts").over(Window.partitionBy("user_id").orderBy("seq"))
    spans = changes_once(user_binlog.select("user_id", "seq", "op", "op_ts", "user_level")).withColumn("until", following)
    return spans.where("op <> 'D' and (until is null or until > op_ts)").select("user_id", "user_level", F.col("op_ts").alias("since"), "until")


def member_time(user_binlog: DataFrame, promotions: DataFrame) -> DataFrame:
    """Seconds per promotion, user and level, for ``promotions`` of (promotion_id, starts, ends)."""
    pairs = overlap_join(level_spans(user_binlog), promotions, ("since", "until"), ("starts", "ends"), BUCKET_SECONDS)
    shared = F.unix_micros(F.least("until", "ends")) - F.unix_micros(F.greatest("since", "starts"))
    return pairs.groupBy("promotion_id", "user_id", "user_level").agg(
        (F.sum(shared).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)").alias("seconds"))
