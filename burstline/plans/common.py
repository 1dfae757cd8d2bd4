"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstline import schemas
from burstline.operators.merge import merge_sensors
from burstline.sources.feeds import read_feed, read_feeds


def merged_readings(spark: SparkSession, folder: str, sensors=schemas.SENSORS) -> DataFrame:
    """The four stored feeds merged into the readings table (one scan per feed)."""
    return merge_sensors(read_feeds(spark, folder, sensors))


def feed(spark: SparkSession, folder: str, sensor: str) -> DataFrame:
    """One stored feed as decoded topic records (kafka columns kept)."""
    return read_feed(spark, folder, sensor)
