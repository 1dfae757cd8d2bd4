"""Publish results: batch tables that a rerun replaces, and checkpointed stream sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                mode: str = "overwrite") -> None:
    """Write a table; the default overwrite mode makes a rerun replace the output."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write a table, then return it as read back from storage.

    Returning the stored copy means callers see exactly what was published,
    and any later use reads the files instead of recomputing the plan.
    """
    write_table(df, path, partition_by, fmt)
    stored = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return stored.select(*df.columns)


def start_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
                 partition_by: list[str] | None = None, available_now: bool = True,
                 query_name: str | None = None) -> StreamingQuery:
    """Start a stream into a file sink with its own checkpoint.

    The file sink commits each micro-batch through its metadata log, so a
    restart from the checkpoint neither loses nor repeats output.
    """
    writer = (df.writeStream.format(fmt).outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read what a stream has committed to a file sink."""
    return spark.read.schema(schema).format(fmt).load(path)


def write_output(df: DataFrame, sink: str, checkpoint: str | None = None, fmt: str = "parquet",
                 partition_by: list[str] | None = None, available_now: bool = True):
    """Publish a result to a named destination.

    A batch frame is written (a rerun replaces it) and nothing is returned; a
    streaming frame starts an append-mode query with its own checkpoint, which
    is returned. ``fmt`` may be ``parquet``, ``json`` or ``kafka`` (then ``sink``
    is ``servers/topic``, ``df`` holds ``key`` and ``value``, and a rerun sends
    the messages again).
    """
    if not df.isStreaming and fmt == "kafka":
        servers, topic = sink.rsplit("/", 1)
        df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return None
    if not df.isStreaming:
        write_table(df, sink, partition_by, fmt)
        return None
    if checkpoint is None:
        raise ValueError("a streaming output needs a checkpoint folder")
    if fmt == "kafka":
        servers, topic = sink.rsplit("/", 1)
        writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    return start_stream(df, sink, checkpoint, fmt=fmt, partition_by=partition_by, available_now=available_now)
