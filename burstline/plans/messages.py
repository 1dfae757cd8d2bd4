"""Message jobs: decode raw topic records with the registry, encode published records.

Decoded readings are written per sensor and undecodable messages, with their
raw bytes and the reason, to a quarantine table. Exports write ``key, value,
topic`` tables ready for a message bus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline import schemas
from burstline.config import job_dir
from burstline.operators import messages
from burstline.plans import service
from burstline.plans.common import feed, merged_readings
from burstline.sources import paths
from burstline.sources.feeds import read_table
from burstline.sources.sinks import publish, write_table
from burstline.streaming import tables


def _registry(spark: SparkSession, folder: str) -> list[dict]:
    return messages.registry_rows(read_table(spark, folder, "avro_schemas"))


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "sensor_messages")
    return messages.classify_messages(raw, _registry(spark, folder))


def ingest_messages_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode raw sensor messages; good rows go to the feeds, the rest to quarantine.

    Both tables are the first load of what :func:`recover_messages` continues.
    """
    root = out or job_dir(spark, "ingest-messages", folder)
    classified = publish(_classified(spark, folder), f"{root}/classified")
    decoded = messages.decoded_readings(classified)
    first = F.lit(0).cast("long")
    write_table(decoded.where(F.col("error").isNull()).drop("error").withColumn("batch_id", first), f"{root}/readings",
                partition_by=["batch_id", "sensor"])
    write_table(messages.quarantine(classified).withColumn("batch_id", first), f"{root}/quarantine", partition_by=["batch_id"])
    return decoded


def _last_load(spark: SparkSession, root: str) -> int:
    """The newest load whose quarantine, which is written last, is complete; 0 is the ingest itself."""
    loads = [int(name.split("=")[1]) for name in paths.names(spark, f"{root}/quarantine") if name.startswith("batch_id=")]
    return max((n for n in loads if paths.exists(spark, f"{tables.batch_path(f'{root}/quarantine', n)}/_SUCCESS")), default=0)


def ingested_readings(spark: SparkSession, root: str) -> DataFrame:
    """All decoded readings under an ingest's folder, recovered ones included."""
    loads = tables.read_batches(spark, f"{root}/readings", schemas.READINGS, before=_last_load(spark, root) + 1)
    return loads.select(*schemas.READING_COLUMNS)


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages under an ingest's folder that still cannot be decoded."""
    versions = tables.read_batches(spark, f"{root}/quarantine", messages.QUARANTINE)
    return versions.where(F.col("batch_id") == _last_load(spark, root)).select(*messages.QUARANTINE.names)


def recover_messages(spark: SparkSession, root: str, avro_schemas: DataFrame) -> DataFrame:
    """Take quarantined messages back in that decode with the registry as it is now; returns their readings.

    ``root`` is the folder of an ingest. Recovered readings join its readings as a new load, and the rest
    of the quarantine becomes the quarantine's next version, written last. Until then readers see neither,
    and a repeated run overwrites both, so no message is taken in twice. Only
    the quarantine is read, not the readings. Copies of a record (topic, partition, offset) give one row.
    """
    load = _last_load(spark, root) + 1
    judged = messages.classify_messages(quarantined_messages(spark, root), messages.registry_rows(avro_schemas)).persist()
    readable = judged.where(F.col("_d.class") == "ok").dropDuplicates(["topic", "partition", "offset"])
    recovered = messages.decoded_readings(readable).drop("error")
    if recovered.isEmpty():
        judged.unpersist()
        return spark.createDataFrame([], schemas.READINGS)
    stored = publish(recovered, tables.batch_path(f"{root}/readings", load), partition_by=["sensor"])
    left = judged.where(F.col("_d.class") != "ok").select(*messages.QUARANTINE.names)
    tables.write_batch(left, f"{root}/quarantine", load)
    judged.unpersist()
    return stored


def recover_quarantined_messages(spark: SparkSession, folder: str, new_schemas: DataFrame, out: str | None = None) -> DataFrame:
    """Ingest with the stored registry, then recover what ``new_schemas``, registered later, can read.

    ``new_schemas`` has the columns of the registry table.
    """
    root = out or job_dir(spark, "recover-messages", folder)
    ingest_messages_job(spark, folder, root)
    registry = read_table(spark, folder, "avro_schemas")
    return recover_messages(spark, root, registry.unionByName(new_schemas))


def message_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and decoding outcome."""
    return messages.message_error_summary(_classified(spark, folder))


def writer_schema_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Writer schema ids in use per topic, and whether the registry knows them."""
    return messages.writer_schema_usage(read_table(spark, folder, "sensor_messages"),
                                        read_table(spark, folder, "avro_schemas"))


def _export(spark: SparkSession, folder: str, df: DataFrame, output: str, out: str | None, job: str) -> DataFrame:
    encoded = messages.encode_published(df, output, _registry(spark, folder))
    path = out or job_dir(spark, job, folder)
    stored = publish(encoded.withColumn("topic", F.lit(output)), path)
    return stored.drop("topic")


def export_stats_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stats records as framed Avro messages keyed by user id, for the stats topic."""
    stats = service.stats_records(merged_readings(spark, folder))
    return _export(spark, folder, stats, "stats", out, "export-stats")


def export_user_ids_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Roster snapshots as framed Avro messages under the constant long key 0."""
    snaps = service.user_ids(merged_readings(spark, folder))
    return _export(spark, folder, snaps, "user-ids", out, "export-user-ids")


def export_rounded_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rounded linear-acceleration records as framed Avro messages keyed by user id."""
    rounded = service.rounded(feed(spark, folder, "linear_acceleration"))
    return _export(spark, folder, rounded, "linear_acceleration_rounded", out, "export-rounded")


def export_all_sensors_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The merged feed as framed Avro sensor records keyed by user id, with the sensor for routing."""
    merged = merged_readings(spark, folder)
    stored = _export(spark, folder, merged, "all-sensors", out, "export-all-sensors")
    return stored.select("sensor", "key", "value")
