"""Read sensor feeds and side tables with explicit schemas.

A feed is one table (or topic dump) per sensor: ``<folder>/<sensor>.parquet``.
Batch reads push column pruning and filters into the Parquet scan. Streaming
reads use the file source, which picks up new files as they land; a single
stored file is watched through a one-file glob, since the file source wants a
folder or a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from burstline import schemas

TABLE_SCHEMAS = {
    **{sensor: schemas.FEED for sensor in schemas.SENSORS},
    "sensor_messages": schemas.MESSAGES,
    "avro_schemas": schemas.REGISTRY,
    "activity_labels": schemas.ACTIVITY_LABELS,
}


def table_path(folder: str, name: str) -> str:
    """Location of a stored table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _schema_for(name: str, schema: T.StructType | None) -> T.StructType:
    if schema is not None:
        return schema
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"no schema known for table {name!r}; pass one")
    return TABLE_SCHEMAS[name]


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read.schema(_schema_for(name, schema)).format(fmt)
    if fmt == "parquet":
        return reader.load(table_path(folder, name))
    return reader.load(f"{folder.rstrip('/')}/{name}")


def read_feed(spark: SparkSession, folder: str, sensor: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored sensor feed (decoded topic records)."""
    return read_table(spark, folder, sensor, schemas.FEED, fmt)


def read_feeds(spark: SparkSession, folder: str, sensors=schemas.SENSORS, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several feeds, keyed by sensor name."""
    return {sensor: read_feed(spark, folder, sensor, fmt) for sensor in sensors}


def _watch_path(path: str) -> str:
    """A path the file stream source can watch: folders as they are, one file as a glob."""
    if path.endswith(".parquet") or path.endswith(".json"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table as a stream of newly arriving files."""
    reader = spark.readStream.schema(_schema_for(name, schema)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name) if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    return reader.load(_watch_path(path))


def stream_feed(spark: SparkSession, folder: str, sensor: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one sensor feed as a stream."""
    return stream_table(spark, folder, sensor, schemas.FEED, max_files_per_trigger)


def stream_feeds(spark: SparkSession, folder: str, sensors=schemas.SENSORS,
                 max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Read several feeds as streams, keyed by sensor name."""
    return {sensor: stream_feed(spark, folder, sensor, max_files_per_trigger) for sensor in sensors}


def read_sensor(spark: SparkSession, source: str, sensor: str, streaming: bool = False, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one sensor feed, as a table or a stream.

    ``fmt`` is ``parquet`` or ``json`` for stored feeds (``source`` is the
    folder holding ``<sensor>.parquet`` or ``<sensor>/``), or ``kafka`` for a
    live topic (``source`` is the bootstrap servers; the topic is the sensor
    name). Kafka records come back raw (``key, value, topic, partition,
    offset, timestamp, timestampType``), to be decoded with
    :func:`burstline.operators.messages.decode_readings`.
    """
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", source).option("subscribe", sensor)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    if streaming:
        return stream_table(spark, source, sensor, schemas.FEED, fmt=fmt)
    return read_table(spark, source, sensor, schemas.FEED, fmt)
