"""The sensor service as batch jobs over stored feeds.

The service merges the four feeds into ``all-sensors``, publishes one Stats
record per merged reading to ``stats``, one roster snapshot per new user to
``user-ids`` and the linear-acceleration readings as display text to
``linear_acceleration_rounded``. Each ``*_job`` writes its table (a rerun
replaces it) and returns the stored rows; the other functions return the
same data as numbers or as of a point in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline import schemas
from burstline.config import job_dir
from burstline.operators import bursts, roster, rounding
from burstline.operators.merge import dedupe_records
from burstline.plans.common import feed, merged_readings
from burstline.plans.flow import output_sizes, sensor_pipeline
from burstline.sources.sinks import publish

OUTPUT_NAMES = ("all-sensors", "stats", "user-ids", "linear_acceleration_rounded")


# ---- the service's four outputs, as DataFrames ---------------------------------------------

def all_sensors(readings: DataFrame) -> DataFrame:
    return readings.select(*schemas.READING_COLUMNS)


def stats_records(readings: DataFrame, compat: bool = True, tz: str = "UTC") -> DataFrame:
    return bursts.stats_report(bursts.recording_stats(readings), compat, tz)


def user_ids(readings: DataFrame) -> DataFrame:
    return roster.user_roster(readings)


def rounded(linear_acceleration: DataFrame, compat: bool = True) -> DataFrame:
    return rounding.round_readings(linear_acceleration, compat)


# ---- published jobs ----------------------------------------------------------------------

def all_sensors_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the four feeds into the all-sensors table, partitioned by sensor."""
    out = out or job_dir(spark, "all-sensors", folder)
    return publish(all_sensors(merged_readings(spark, folder)), out, partition_by=["sensor"])


def recording_stats_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish one Stats text record per merged reading."""
    out = out or job_dir(spark, "stats", folder)
    return publish(stats_records(merged_readings(spark, folder)), out)


def user_ids_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish one roster snapshot per user, at the user's first record."""
    out = out or job_dir(spark, "user-ids", folder)
    return publish(user_ids(merged_readings(spark, folder)), out)


def rounded_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish linear-acceleration readings as display text."""
    out = out or job_dir(spark, "linear_acceleration_rounded", folder)
    return publish(rounded(feed(spark, folder, "linear_acceleration")), out)


def backfill_all_outputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the whole service once over stored feeds and report each output's size.

    The merged feed is written first and every other output reads it back, so
    each feed is scanned once. Each output is overwritten, so a rerun leaves
    the outputs as they were.
    """
    return output_sizes(sensor_pipeline(spark, folder, out or job_dir(spark, "backfill", folder)))


# ---- the same data as numbers, and as of an instant ------------------------------------------

def recording_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running stats per merged reading: count, elapsed_cs and rate as numbers."""
    return bursts.recording_stats(merged_readings(spark, folder))


def sessionize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merged readings with the gap since the user's previous record, reset flag and burst number."""
    return bursts.sessionize(merged_readings(spark, folder))


def latest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current stats: the last running-stats row."""
    return bursts.latest_stats(bursts.annotate_bursts(merged_readings(spark, folder)))


def stats_as_of(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """Each user's stats as they stood at ``as_of_ms`` (default: the midpoint of the arrivals)."""
    readings = merged_readings(spark, folder)
    if as_of_ms is None:
        as_of_ms = default_instant(readings)
    return bursts.stats_as_of(bursts.annotate_bursts(readings), as_of_ms)


def first_seen_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first record in the merged feed."""
    return roster.first_seen(merged_readings(spark, folder))


def roster_as_of(spark: SparkSession, folder: str, as_of_ms: int | None = None) -> DataFrame:
    """The known users at ``as_of_ms`` (default: the midpoint of the arrivals)."""
    readings = merged_readings(spark, folder)
    if as_of_ms is None:
        as_of_ms = default_instant(readings)
    return roster.roster_as_of(readings, as_of_ms)


def roster_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and cumulative known users per UTC day."""
    return roster.roster_growth_daily(roster.first_seen(merged_readings(spark, folder)))


def quantized_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-acceleration readings rounded to 8 decimals as the display does."""
    return rounding.quantized_readings(feed(spark, folder, "linear_acceleration"))


def rounded_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-acceleration display text without the legacy clamp; NaN and infinity as NULL."""
    return rounded(feed(spark, folder, "linear_acceleration"), compat=False)


def stats_report_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Stats text records with NULL for an undefined rate."""
    return stats_records(merged_readings(spark, folder), compat=False)


def dedupe_feeds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The merged feed with records read twice removed, written as a table."""
    out = out or job_dir(spark, "dedupe-feeds", folder)
    return publish(dedupe_records(merged_readings(spark, folder)), out, partition_by=["sensor"])


def default_instant(readings: DataFrame) -> int:
    """Midpoint between the first and last arrival: a default instant for as-of reports."""
    row = readings.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
    if row[0] is None:
        return 0
    return int((row[0] + row[1]) // 2)
