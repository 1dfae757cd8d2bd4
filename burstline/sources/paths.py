"""Folders in whatever store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    store, target = _store(spark, path)
    return store.exists(target)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    store, target = _store(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(target)] if store.exists(target) else []


def remove(spark: SparkSession, path: str) -> None:
    store, target = _store(spark, path)
    store.delete(target, True)
