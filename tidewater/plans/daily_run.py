"""The offline entry point: refresh one day of every layer, resumable step by step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import ads, dwd, dws, ods
from tidewater.session import run_folder
from tidewater.sources.files import replace_partition
from tidewater.sources.tables import ShopTables

# Steps of the daily run, in order; each is recorded when it finishes.
STEPS = ("load_raw", "build_detail", "build_summary", "build_report", "rebuild_user_history")


class StepFailed(RuntimeError):
    """Raised to stop a run part-way (used to exercise resumption)."""


class StepLog:
    """Finished steps of one day's runs, one marker file per step in a shared folder per run.

    A run that stopped part-way is taken up again; once all its steps are done, the next
    call starts a new run and so refreshes the day from whatever has arrived since."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        run = 1
        while self.fs.exists(self._path(f"{path}/run={run}/{STEPS[-1]}.done")):
            run += 1
        self.root = f"{path}/run={run}"

    def done(self, step: str) -> bool:
        return self.fs.exists(self._path(f"{self.root}/{step}.done"))

    def mark(self, step: str) -> None:
        self.fs.create(self._path(f"{self.root}/{step}.done"), True).close()


def _day_rows(df: DataFrame, column: str, day: str) -> DataFrame:
    return df.where(F.col(column) == F.to_date(F.lit(day)))


def run_day(spark: SparkSession, base: str, warehouse: str, day: str, stop_before: str | None = None) -> DataFrame:
    """Refresh day ``day`` of the warehouse under ``warehouse`` from the raw sources under
    ``base``: raw partitions by arrival day, detail facts, summaries and the report row of
    the day (from all rows however late they arrived), then the user history whole.

    Only partitions of ``day`` are replaced, also where nothing is left for them, so other days
    are untouched. A call after a failure skips the steps that had finished; a call after a
    finished run refreshes the day anew.
    """
    t = ShopTables(spark, base)
    log = StepLog(spark, f"{warehouse}/_steps/{day}")

    def replace(table: str, rows: DataFrame, column: str, within: Sequence[str] = ()) -> None:
        replace_partition(_day_rows(rows, column, day), f"{warehouse}/{table}", column, day, within=within)

    actions = {
        "load_raw": lambda: ods.load_all_raw_day(spark, base, f"{warehouse}/ods", day),
        "build_detail": lambda: (
            replace("dwd/log_split", dwd.log_split(t.app_log), "event_day", ["route"]),
            replace("dwd/order_detail", dwd.order_detail_fact(t.order_detail, t.order_binlog, t.sku_dim, t.province_dim),
                    "order_day"),
            replace("dwd/payment_success", dwd.payment_success_fact(t.payment_log, t.order_binlog), "pay_day")),
        "build_summary": lambda: (
            replace("dws/user_day", dws.user_day(t.app_log, t.order_binlog, t.payment_log), "day"),
            replace("dws/sku_day", dws.sku_day(t.order_detail, t.app_log), "day")),
        "build_report": lambda: replace(
            "ads/daily_kpi", ads.daily_kpi(t.app_log, t.user_binlog, t.order_binlog, t.payment_log, day, day), "day"),
        "rebuild_user_history": lambda: dwd.user_history(t.user_binlog).write.mode("overwrite").parquet(
            f"{warehouse}/dim/user_history"),
    }
    for step in STEPS:
        if log.done(step):
            continue
        if step == stop_before:
            raise StepFailed(step)
        actions[step]()
        log.mark(step)
    report = spark.read.schema(
        "dau BIGINT, active_devices BIGINT, new_users BIGINT, orders BIGINT, buyers BIGINT, gmv DECIMAL(18,2), "
        "paid_orders BIGINT, paid_amount DECIMAL(18,2), day DATE").parquet(f"{warehouse}/ads/daily_kpi")
    return _day_rows(report, "day", day).select(
        "day", "dau", "active_devices", "new_users", "orders", "buyers", "gmv", "paid_orders", "paid_amount")


def offline_daily_run(spark: SparkSession, base: str, day: str = "2026-03-15") -> DataFrame:
    return run_day(spark, base, run_folder(spark, "warehouse"), day)


OFFLINE_DAILY_RUN_SQL = ads.DAILY_KPI_SQL.replace(
    "range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)", "range(DATE '2026-03-15', DATE '2026-03-16', INTERVAL 1 DAY)")
