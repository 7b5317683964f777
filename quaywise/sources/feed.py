"""Feed transport: decoding Kafka records and reading / writing feed topics.

A topic is either a Kafka topic (needs the Kafka connector on the classpath) or a
*folder topic*: a folder of Parquet files with the Kafka source's columns, which
a file stream replays in arrival order. Both deliver the same columns, so every
downstream operator works unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.sources.schema import FEED_RECORDS

ROW_GROUP = {"parquet.block.row.count.limit": "128"}


def decode_messages(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Kafka records -> ``(value string, ingest_ts timestamp)``.

    The value is decoded as UTF-8 text, or as empty text if it is not UTF-8, and the
    record's create time becomes the ingest time. ``keep_position`` also keeps ``partition`` and ``offset``, which
    identify a record.
    """
    text = F.col("value").cast("string")
    cols: list[Column] = [F.when(F.is_valid_utf8(text) | text.isNull(), text).otherwise("").alias("value"),
                          F.col("timestamp").cast("timestamp").alias("ingest_ts")]
    if keep_position:
        cols = [F.col("partition"), F.col("offset"), *cols]
    return raw.select(*cols)


def read_feed_stream(spark: SparkSession, source: str, options: dict | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Subscribe to a feed topic as a stream of raw records.

    ``fmt="kafka"`` reads a Kafka topic (``options`` carry the bootstrap servers
    and ``subscribe``); any file format reads a folder topic at ``source`` with the
    fixed record schema, never an inferred one.
    """
    options = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**options).load()
    return spark.readStream.format(fmt).schema(FEED_RECORDS).options(**options).load(source)


def write_messages(messages: DataFrame, sink: str, topic: str, fmt: str = "parquet",
                   options: dict | None = None) -> None:
    """Publish keyless records (``value`` plus optional ``headers``) to a topic.

    For Kafka the records go to ``topic`` through the connector. For a folder
    topic the records are appended as Parquet with the Kafka source's columns so
    that a file stream, or ``flatten_visits``, reads them back like Kafka records. A value
    holds a whole sweep, and readers decode up to 4,096 rows of a row group at once, so
    row groups are kept short.
    """
    options = dict(options or {})
    if fmt == "kafka":
        (messages.select(F.lit(None).cast("binary").alias("key"), "value", "headers")
         .write.format("kafka").option("topic", topic).options(**options).save())
        return
    (messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "headers",
    ).write.mode("append").format(fmt).options(**ROW_GROUP | options).save(sink))
