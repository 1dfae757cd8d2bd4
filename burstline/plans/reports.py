"""Reports over the stored feeds: delivery health, data quality, bursts and usage.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstline.operators import approx, bursts, quality, recording_reports
from burstline.operators.merge import merge_sensors
from burstline.plans.common import feed, merged_readings


def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    return bursts.annotate_bursts(merged_readings(spark, folder))


def feed_health_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless rows, rows read twice, records sent twice and broken clocks, per feed."""
    return quality.feed_health_by_sensor(merged_readings(spark, folder))


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, wrong-length, non-finite and clamped readings per user and sensor."""
    return quality.reading_quality_report(merged_readings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings reach the broker, per user and sensor."""
    return quality.late_arrivals(merged_readings(spark, folder))


def device_time_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose device time runs backwards, per user and sensor."""
    return quality.device_time_regressions(merged_readings(spark, folder))


def user_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that differ only in case or surrounding spaces."""
    return quality.user_id_variants(merged_readings(spark, folder))


def sampling_rate_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Achieved sampling rate per user and sensor from device-clock spacing."""
    return quality.sampling_rate_by_sensor(merged_readings(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sensor and time spans of each app recording session."""
    return quality.session_summary(merged_readings(spark, folder))


def user_sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors each user's phone delivers, and how much."""
    return quality.user_sensor_coverage(merged_readings(spark, folder))


def concurrent_recorders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and rows per arrival minute."""
    return quality.concurrent_recorders(merged_readings(spark, folder))


def light_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ambient light per user and hour of day."""
    return quality.light_hourly_profile(merge_sensors({"light": feed(spark, folder, "light")}))


def top_users_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users who sent the most readings."""
    return quality.top_users_by_volume(merged_readings(spark, folder))


def burst_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recording burst."""
    return recording_reports.burst_summary(_annotated(spark, folder))


def idle_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's silences between bursts."""
    return recording_reports.idle_periods(_annotated(spark, folder))


def daily_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bursts begun and recorded time per user and day."""
    return recording_reports.daily_user_summary(_annotated(spark, folder))


def motion_intensity_by_burst(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerometer magnitude statistics per burst."""
    return recording_reports.motion_intensity_by_burst(_annotated(spark, folder))


def backlog_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts delivered late from an offline buffer."""
    return recording_reports.backlog_bursts(_annotated(spark, folder))


def clock_skew_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone's clock offset from the broker."""
    return recording_reports.clock_skew_by_user(_annotated(spark, folder))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_distinct_users_daily(merged_readings(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-gap quantiles per sensor."""
    return approx.approx_gap_quantiles(merged_readings(spark, folder))


def approx_magnitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate magnitude quantiles per user and motion sensor."""
    return approx.approx_magnitude_quantiles(merged_readings(spark, folder))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users sending at least one percent of all readings."""
    return approx.approx_heavy_users(merged_readings(spark, folder))


def reading_sample(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    """A uniform random sample of merged readings."""
    return approx.reading_sample(merged_readings(spark, folder), fraction)


def device_clock_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Device-clock silences of 5 s or more within app sessions."""
    return quality.device_clock_gaps(merged_readings(spark, folder))
