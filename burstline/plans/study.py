"""Jobs of the study team: analysis-ready readings, fused sensors, follow-up, sharing and erasure.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that write leave their input as it is.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline import schemas
from burstline.config import job_dir
from burstline.operators import resampling, study
from burstline.plans import reports, service
from burstline.plans.common import feed, merged_readings
from burstline.sources.feeds import read_table, table_path
from burstline.sources.sinks import publish, write_table

#: Session setting with the secret that pseudonyms are made with.
SHARE_SECRET_CONF = "spark.burstline.shareSecret"


def clean_readings_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One analysis-ready row per real reading; unusable rows go to a quarantine table with their reason."""
    root = out or job_dir(spark, "clean-readings", folder)
    judged = study.judge_readings(merged_readings(spark, folder))
    write_table(judged.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return publish(study.clean_readings(judged), f"{root}/readings", partition_by=["sensor"])


def fuse_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every accelerometer reading beside the phone's latest other readings, in device time."""
    return study.fuse_sensors(merged_readings(spark, folder))


def resample_recordings(spark: SparkSession, folder: str, step_ms: int = resampling.STEP_MS, out: str | None = None) -> DataFrame:
    """The motion sensors of all phones at one even sampling rate, written as a table."""
    root = out or job_dir(spark, f"resample-recordings-{int(step_ms)}", folder)
    readings = merged_readings(spark, folder, schemas.MOTION_SENSORS)
    return publish(resampling.resample(readings, step_ms), root)


def movement_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The main movement frequency of every ten seconds of recording, such as the step rate."""
    resampled = resampling.resample(merged_readings(spark, folder, ("accelerometer",)))
    return resampling.movement_frequency(resampled)


def participant_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each participant records, and for how many of the sessions they answer."""
    feeds = None
    for sensor in schemas.SENSORS:
        part = feed(spark, folder, sensor).select("user_id", "session_id", "time_ms", "kafka_ts")
        feeds = part if feeds is None else feeds.unionByName(part)
    return study.participant_compliance(feeds, read_table(spark, folder, "activity_labels"))


def share_study_data(spark: SparkSession, folder: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Readings and self-reports under pseudonyms, written as two tables that still join.

    Without ``secret`` the session setting ``spark.burstline.shareSecret`` is used, and without that a
    fresh random one: such pseudonyms cannot be linked with those of another run.
    """
    secret = secret or spark.conf.get(SHARE_SECRET_CONF, None) or secrets.token_hex(32)
    root = out or job_dir(spark, "share-study", folder)
    write_table(study.pseudonymize(read_table(spark, folder, "activity_labels"), secret), f"{root}/activity_labels")
    return publish(study.pseudonymize(merged_readings(spark, folder), secret), f"{root}/readings", partition_by=["sensor"])


def erase_participant(spark: SparkSession, folder: str, user_id: str | None = None, out: str | None = None) -> DataFrame:
    """Copies of all tables without one participant (default: the most active user), and outputs rebuilt from them.

    Returns the rows removed and kept per table. The tables land under ``<out>/tables``, the
    service's four outputs under ``<out>/outputs``.
    """
    if user_id is None:
        top = reports.top_users_by_volume(spark, folder).where("rank = 1").first()
        user_id = top.user_id if top else ""
    root = out or job_dir(spark, "erase-participant", folder)
    result = None
    for name in (*schemas.SENSORS, "sensor_messages", "activity_labels"):
        table = read_table(spark, folder, name)
        owner = study.message_user_id(F.col("key")) if name == "sensor_messages" else F.col("user_id")
        kept = publish(table.where(~study.is_participant(owner, user_id)), table_path(f"{root}/tables", name))
        # Both counts come from the files' footers.
        total = table.agg(F.count(F.lit(1))).scalar()
        row = kept.agg(F.count(F.lit(1)).alias("kept")).select(
            F.lit(name).alias("table_name"), (total - F.col("kept")).alias("removed"), "kept")
        result = row if result is None else result.unionByName(row)
    service.backfill_all_outputs(spark, f"{root}/tables", f"{root}/outputs")
    return result
