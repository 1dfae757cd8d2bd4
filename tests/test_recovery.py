"""Quarantined messages come back once their schema is registered, and only once."""

import json

from burstline import schemas
from burstline.plans import messages
from burstline.sources.feeds import read_table

LATE = {"type": "record", "name": "Reading", "fields": [
    {"name": "time", "type": "long"}, {"name": "sessionId", "type": "string"},
    {"name": "values", "type": {"type": "array", "items": "float"}}]}


def _late(spark, number):
    """Made-up registrations of one schema for all sensor topics."""
    return spark.createDataFrame([(number, f"{s}-value", 99, "AVRO", json.dumps(LATE), False) for s in schemas.SENSORS], schemas.REGISTRY)


def _records(df):
    return {(r.sensor, r.kafka_partition, r.seq): str(r) for r in df.select(*schemas.READING_COLUMNS).collect()}


def _unregistered(spark, folder):
    """The schema id that most unreadable messages of the folder name."""
    usage = messages.writer_schema_usage(spark, folder).where("not registered").groupBy("schema_id").sum("messages")
    return usage.orderBy("sum(messages)", ascending=False).first().schema_id


def test_an_interrupted_recovery_is_invisible_and_repeated(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path / "run")
    messages.ingest_messages_job(spark, folder, root)
    decoded = messages.ingested_readings(spark, root)
    rows = decoded.count()
    # What a run leaves that stopped between its two writes.
    decoded.limit(3).write.partitionBy("sensor").parquet(f"{root}/readings/batch_id=1")
    assert messages.ingested_readings(spark, root).count() == rows
    registry = read_table(spark, folder, "avro_schemas")
    assert messages.recover_messages(spark, root, registry).count() == 0
    registry = registry.unionByName(_late(spark, _unregistered(spark, folder)))
    recovered = messages.recover_messages(spark, root, registry).count()
    assert recovered > 0 and messages.ingested_readings(spark, root).count() == rows + recovered
