"""Search keywords that gain most from one day to the next, by mergeable frequency sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_HOUR, event_kind, utc_trunc, with_payload
from tidewater.operators.ranking import first_k
from tidewater.plans.traffic import normalize_keyword
from tidewater.session import run_folder
from tidewater.streaming.io import source_stream
from tidewater.streaming.logs import each_once, land_messages

#: Keywords that a sketch tracks. A count is off by less than 1 / (0.75 * TRACKED) of its hour's searches, and exact
#: while an hour has fewer than three quarters as many different keywords.
TRACKED = 10_000


def hourly_counts(searches: DataFrame) -> DataFrame:
    """Searches per hour and keyword, from one sketch per hour that tasks build in parts and merge."""
    sketches = searches.groupBy("hour_start").agg(F.expr(f"approx_top_k_accumulate(keyword, {TRACKED})").alias("sketch"))
    top = F.explode(F.expr(f"approx_top_k_estimate(sketch, {TRACKED})")).alias("e")
    return sketches.select("hour_start", top).select("hour_start", F.col("e.item").alias("keyword"), F.col("e.count").alias("searches"))


def trending(searches: DataFrame, k: int = 5) -> DataFrame:
    """Per hour, the ``k`` keywords searched more often than in the same hour of the day before, by gain."""
    counts = hourly_counts(searches)
    before = counts.select((F.col("hour_start") + F.expr("INTERVAL 24 HOURS")).alias("hour_start"), "keyword", F.col("searches").alias("searches_before"))
    gains = (counts.join(before, ["hour_start", "keyword"], "left").withColumn("searches_before", F.coalesce("searches_before", F.lit(0)))
             .withColumn("gain", F.col("searches") - F.col("searches_before")).where("gain > 0"))
    return first_k(gains, ["hour_start"], [F.desc("gain"), F.col("keyword")], k).select(
        "hour_start", "rank", "keyword", "searches", "searches_before", "gain")


def trending_keywords(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Keywords land with their hour, and sketches are made on read, so late rows correct their hour."""
    def slim(df: DataFrame) -> DataFrame:
        searched = (event_kind("event_type") == "page") & (F.col("item_type") == "keyword")
        rows = with_payload(df, text=("item", "item_type")).withColumn("item", F.when(searched, F.col("item")))
        return rows.withColumns({"hour_start": utc_trunc("ts", MICROS_PER_HOUR), "keyword": normalize_keyword(F.col("item"))})

    table = land_messages(spark, stream, folder, slim, "hour_start TIMESTAMP, keyword STRING")
    return trending(each_once(spark, table).where("hour_start is not null and keyword <> ''"))


def rt_trending_keywords(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    return trending_keywords(spark, source_stream(spark, base, "app_log", max_files), run_folder(spark, "rt_trending_keywords"))


TRENDING_KEYWORDS_SQL = """
WITH log AS (SELECT *, CASE WHEN json_valid(props) THEN CAST(props AS JSON) END AS j FROM app_log
             QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1),
s AS (SELECT epoch_us(ts) // 3600000000 AS h,
             lower(nfc_normalize(regexp_replace(j->>'$.item', '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) AS keyword
      FROM log WHERE lower(trim(event_type)) = 'page' AND j->>'$.item_type' = 'keyword' AND ts IS NOT NULL),
c AS (SELECT h, keyword, COUNT(*) AS n FROM s WHERE keyword <> '' GROUP BY ALL),
g AS (SELECT c.h, c.keyword, c.n, COALESCE(b.n, 0) AS m FROM c LEFT JOIN c b ON b.h = c.h - 24 AND b.keyword = c.keyword)
SELECT to_timestamp(h * 3600) AS hour_start, CAST(row_number() OVER (PARTITION BY h ORDER BY n - m DESC, keyword) AS INTEGER) AS rank, keyword,
       n AS searches, m AS searches_before, n - m AS gain
FROM g WHERE n > m QUALIFY rank <= 5
"""
