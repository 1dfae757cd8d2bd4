"""The whole service in one call: four feeds in, four outputs out, batch or streaming.

The merged feed fans out to the stats and the roster; the linear-acceleration
feed also feeds the rounded output. In batch the merged feed is written once
and the other outputs read it back; streaming starts one query per output,
each with its own checkpoint under ``<sinks>/_checkpoints``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators import bursts, roster, rounding
from burstline.operators.merge import merge_sensors
from burstline.operators.messages import decode_readings
from burstline.sources.feeds import read_sensor
from burstline.sources.sinks import publish, read_sink, write_output
from burstline.streaming import roster as stream_roster
from burstline.streaming import stats as stream_stats
from burstline.streaming import tables


def sensor_pipeline(spark: SparkSession, sources: str, sinks: str, streaming: bool = False, fmt: str = "parquet",
                    registry: list[dict] | None = None):
    """Run the service from the feeds under ``sources`` into the outputs under ``sinks``.

    ``fmt`` is ``parquet`` or ``json`` for stored feeds, or ``kafka`` for topics (``sources`` is
    then the bootstrap servers and ``registry`` the schema registry rows; messages that cannot
    be decoded are left out). Outputs are file tables. Returns the four stored outputs (batch)
    or the four started queries (streaming), by output name.
    """
    if fmt == "kafka" and registry is None:
        raise ValueError("Kafka input needs the schema registry rows to decode messages")

    def feed(sensor: str):
        df = read_sensor(spark, sources, sensor, streaming=streaming, fmt=fmt)
        if fmt == "kafka":
            df = decode_readings(df, registry).where(F.col("error").isNull()).drop("error")
        return df

    def feeds():
        return {s: feed(s) for s in schemas.SENSORS}

    if not streaming:
        merged = publish(merge_sensors(feeds()), f"{sinks}/all-sensors", partition_by=["sensor"])
        lin = merged.where(F.col("sensor") == "linear_acceleration")
        outputs = {"stats": bursts.stats_report(bursts.recording_stats(merged)), "user-ids": roster.user_roster(merged),
                   "linear_acceleration_rounded": rounding.round_readings(lin)}
        # They only read the stored merged feed, so they run as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            running = {name: pool.submit(publish, rows, f"{sinks}/{name}") for name, rows in outputs.items()}
            return {"all-sensors": merged} | {name: stored.result() for name, stored in running.items()}
    checkpoints = f"{sinks}/_checkpoints"
    return {
        "all-sensors": write_output(merge_sensors(feeds()), f"{sinks}/all-sensors", f"{checkpoints}/all-sensors",
                                    partition_by=["sensor"]),
        "stats": stream_stats.start_recording_stats(
            merge_sensors(feeds()), f"{sinks}/_state", f"{checkpoints}/stats",
            lambda rows, batch_id: tables.write_batch(bursts.stats_report(rows), f"{sinks}/stats", batch_id)),
        "user-ids": stream_roster.stream_user_roster(merge_sensors(feeds()), f"{sinks}/user-ids",
                                                     f"{checkpoints}/user-ids"),
        "linear_acceleration_rounded": write_output(
            rounding.round_readings(feed("linear_acceleration")),
            f"{sinks}/linear_acceleration_rounded", f"{checkpoints}/linear_acceleration_rounded"),
    }


def stored_outputs(spark: SparkSession, sinks: str) -> dict[str, DataFrame]:
    """What the four streaming queries have written under ``sinks`` so far, by output name."""
    return {
        "all-sensors": read_sink(spark, f"{sinks}/all-sensors", schemas.READINGS).select(*schemas.READING_COLUMNS),
        "stats": tables.read_batches(spark, f"{sinks}/stats", schemas.STATS_REPORT).drop("batch_id"),
        "user-ids": stream_roster.read_roster(spark, f"{sinks}/user-ids"),
        "linear_acceleration_rounded": read_sink(spark, f"{sinks}/linear_acceleration_rounded", schemas.ROUNDED),
    }


def output_sizes(outputs: dict[str, DataFrame]) -> DataFrame:
    """``output, row_count`` of every output."""
    sizes = [df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).cast("long").alias("row_count")) for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, sizes)
