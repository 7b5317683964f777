"""Readers for the tables the jobs consume.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so Catalyst pushes filters and column pruning
down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, most_splits: int = 8) -> DataFrame:
    """Deal the rows of a small scan over all cores before CPU-heavy parsing.

    A small feed is one or a few files and would be parsed in as few tasks. Only scans
    of fewer than ``most_splits`` splits (1 GB at Spark's default split size) are dealt
    out; a larger feed is parsed where it is read and never crosses the network. To
    give it more tasks, lower ``spark.sql.files.maxPartitionBytes``. The poll log's
    small bodies parse faster where they are than after a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, most_splits) else df


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka records of the stop-monitoring topic (``key, value, topic, partition, offset, timestamp, ...``)."""
    return spread(read_table(spark, tables_dir, "feed_records"))


def relay_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka records of the standby poller, which watches the same stops in sweeps of its own."""
    return spread(read_table(spark, tables_dir, "relay_records"))


def stop_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing log of single-stop HTTP polls."""
    return read_table(spark, tables_dir, "stop_responses")


def watch_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop ids the pollers follow; the list that decides what is analysed."""
    return read_table(spark, tables_dir, "watch_stops")


def delay_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by an update-mode hourly worst-delay stream."""
    return read_table(spark, tables_dir, "delay_changelog")


def passage_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published passages table: greatest predicted times per journey, stop name and headsign."""
    return read_table(spark, tables_dir, "passage_snapshot")
