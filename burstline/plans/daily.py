"""The service run day by day: each run reads one day of the feeds and what earlier runs stored.

A day's run adds a ``day=...`` folder to each of the four outputs and to the stored state:

* ``state``: where every user's recording stands after the day (see :func:`burstline.operators.bursts.burst_state`);
* ``first-seen``: the users that first appeared on the day;
* ``summary``: one row per user with readings on the day.

All it reads of the past are the newest earlier ``state`` and the ``first-seen`` users, never their readings.
The feeds are first sorted into a folder for each day, in one pass, so that a day's run reads only its own rows.
A rerun of the latest day replaces its folders and starts from the same state, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstline import schemas
from burstline.config import job_dir
from burstline.operators import bursts, roster, rounding
from burstline.operators.merge import merge_sensors
from burstline.plans.common import feed, merged_readings
from burstline.sources import paths
from burstline.sources.sinks import publish, write_table
from burstline.streaming.roster import FIRST_SEEN

SUMMARY = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("records", T.LongType()), T.StructField("is_new", T.BooleanType()),
                        *(T.StructField(name, T.LongType()) for name in bursts.STATE_COLUMNS)])
STATE = T.StructType([SUMMARY["user_id"], *(SUMMARY[name] for name in bursts.STATE_COLUMNS)])
_DAY = T.StructField("day", T.DateType())
DAY_PARTS = 32


def _read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, _DAY])
    return spark.read.schema(full).parquet(root) if paths.exists(spark, root) else spark.createDataFrame([], full)


def sort_into_days(readings: DataFrame, path: str) -> list[dt.date]:
    """Store merged readings in a folder for each UTC date of arrival; returns the dates in order.

    Feeds are seldom stored by time, so without this every day's run would scan them whole. A day's rows are
    dealt to several tasks.
    """
    day = F.date_from_unix_date(F.floor(F.col("arrival_ms") / 86_400_000).cast("int"))
    rows = readings.withColumn("day", day).repartition("day", F.pmod("seq", F.lit(DAY_PARTS)))
    write_table(rows, path, partition_by=["day"])
    return sorted(dt.date.fromisoformat(name.split("=")[1]) for name in paths.names(readings.sparkSession, path) if name.startswith("day="))


def day_readings(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The merged feeds of one day, for a run of that day alone; the bounds on ``kafka_ts`` reach the scans."""
    start = (day - dt.date(1970, 1, 1)).days * 86_400
    arrived = (F.col("kafka_ts") >= F.timestamp_seconds(F.lit(start))) & (F.col("kafka_ts") < F.timestamp_seconds(F.lit(start + 86_400)))
    return merge_sensors({sensor: feed(spark, folder, sensor).where(arrived) for sensor in schemas.SENSORS})


def run_day(readings: DataFrame, root: str, day: dt.date) -> None:
    """Add one day's merged readings to the outputs and the state under ``root``. Earlier days must have run."""
    spark = readings.sparkSession
    earlier = [name for name in paths.names(spark, f"{root}/state") if name.startswith("day=") and name < f"day={day}"]
    state = spark.read.schema(STATE).parquet(f"{root}/state/{max(earlier)}") if earlier else spark.createDataFrame([], STATE)
    merged = publish(readings, f"{root}/all-sensors/day={day}", partition_by=["sensor"])

    def add_stats() -> None:
        annotated = bursts.annotate_bursts(merged.drop("readings"), state=state).persist()
        write_table(bursts.stats_report(annotated), f"{root}/stats/day={day}")
        known = state.select("user_id", F.lit(False).alias("is_new"))
        today = bursts.burst_state(annotated, more={"records": F.count("*")}).join(known, "user_id", "left").fillna(True, ["is_new"])
        today = publish(today.select(SUMMARY.names), f"{root}/summary/day={day}")
        annotated.unpersist()
        unchanged = state.join(today, "user_id", "left_anti")
        write_table(unchanged.unionByName(today.select(STATE.names)), f"{root}/state/day={day}")

    def add_users() -> None:
        fresh = publish(roster.first_seen(merged).join(state, "user_id", "left_anti").select(FIRST_SEEN.names), f"{root}/first-seen/day={day}")
        users = _read_days(spark, f"{root}/first-seen", FIRST_SEEN).where(F.col("day") <= F.lit(day))
        snapshots = roster.roster_snapshots(users, emit_after_rank=state.count()) if fresh.take(1) else spark.createDataFrame([], schemas.ROSTER)
        write_table(snapshots.select("time_ms", "ids"), f"{root}/user-ids/day={day}")

    def add_rounded() -> None:
        moved = merged.where(F.col("sensor") == "linear_acceleration")
        write_table(rounding.round_readings(moved), f"{root}/linear_acceleration_rounded/day={day}")

    with ThreadPoolExecutor(max_workers=3) as pool:
        for part in [pool.submit(add) for add in (add_stats, add_users, add_rounded)]:
            part.result()


def daily_service_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the service for every day of the feeds in turn; one row per day and user with readings that day.

    ``is_new`` marks a user without readings on earlier days. ``count``, ``elapsed_cs`` and
    ``last_arrival_ms`` are the user's running stats after the day's last record.
    """
    root = root or job_dir(spark, "daily-service", folder)
    arrived = f"{root}/arrived"
    for day in sort_into_days(merged_readings(spark, folder), arrived):
        run_day(spark.read.schema(schemas.READINGS).parquet(f"{arrived}/day={day}"), root, day)
    return _read_days(spark, f"{root}/summary", SUMMARY).select("day", "user_id", "records", "is_new", "count", "elapsed_cs", "last_arrival_ms")
