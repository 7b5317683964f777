"""Long-running Structured Streaming jobs over a feed topic.

The feed is read with the fixed record schema, decoded, flattened with the same
operators the batch queries use, and given a 10-second watermark on the visits'
ingest time. A record that yields no visit does not advance it.

* **live jobs** - two complete-mode aggregates from one parsed stream: hourly
  worst delays (every 2 minutes) and passage times (every minute). Each refresh
  replaces a published table with the whole current result. Complete mode keeps
  all state, so late records still update their hour; the checkpoint keeps that
  state across restarts, so a restart never republishes a partial result.
* **changelog job** - update mode: each micro-batch appends the keys it touched
  to a managed table partitioned by ``batch_id``; a replayed batch overwrites its
  own partition, so the output is exactly-once. Visits of hours already closed
  by the watermark are dropped.
* **memory changelog** - the same update-mode rows appended to a named
  in-memory table (single-machine inspection only; it lives on the driver).
* **bounded passages** - passage times per ingest *day* in update mode, so the
  watermark evicts a day's state once it is closed; each micro-batch appends the
  keys it touched under its ``batch_id`` and readers fold the changelog with
  ``max`` (``compact_passage_changelog``), which gives the unbounded job's answer
  for every record that is not later than the watermark.
* **visits ingest** - append-only visits and quarantined records through the
  file sink, whose commit log makes a restart neither lose nor repeat a record.
* **watched delays** - the live delay aggregate over the watch list, joined to
  the stream as a static table.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``: the
defaults are the production cadences; replays pass ``{"availableNow": True}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaywise.functions.times import utc_text
from quaywise.operators.delays import format_window_bounds, hourly_max_delay_windowed
from quaywise.operators.flatten import flatten_visits, quarantine_records
from quaywise.operators.positions import passage_times
from quaywise.operators.watch import restrict_to_stops
from quaywise.sources import catalog
from quaywise.sources.feed import decode_messages, read_feed_stream
from quaywise.sources.schema import HOURLY_COLUMNS, HOURLY_DELAYS, PASSAGE_COLUMNS, PASSAGE_KEYS, PASSAGES

WATERMARK = "10 seconds"
DAY = "1 day"
DELAY_TRIGGER = {"processingTime": "2 minutes"}
PASSAGE_TRIGGER = {"processingTime": "1 minute"}


def feed_messages(spark: SparkSession, source: str, options: dict | None = None, fmt: str = "parquet",
                  keep_position: bool = False) -> DataFrame:
    """Decoded feed records as a stream."""
    return decode_messages(read_feed_stream(spark, source, options, fmt), keep_position=keep_position)


def feed_visits(spark: SparkSession, source: str, options: dict | None = None, fmt: str = "parquet",
                watermark: str = WATERMARK) -> DataFrame:
    """Visits of the feed as a stream, with the watermark on their ingest time."""
    return flatten_visits(feed_messages(spark, source, options, fmt)).withWatermark("ingest_ts", watermark)


def hourly_delay_stream(visits: DataFrame) -> DataFrame:
    """Streaming hourly worst delays with UTC text bounds, in the published column order."""
    return format_window_bounds(hourly_max_delay_windowed(visits)).select(*HOURLY_COLUMNS)


def _publisher(table: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        catalog.publish_snapshot(batch, table)
    return publish


def publish_complete(result: DataFrame, table: str, checkpoint: str, trigger: dict,
                     name: str | None = None) -> StreamingQuery:
    """Start a complete-mode query that replaces ``table`` with the whole result each refresh."""
    writer = (result.writeStream.outputMode("complete").foreachBatch(_publisher(table))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_live_jobs(visits: DataFrame, delays_table: str, passages_table: str, checkpoint_root: str,
                    delay_trigger: dict = DELAY_TRIGGER,
                    passage_trigger: dict = PASSAGE_TRIGGER) -> list[StreamingQuery]:
    """Start the delay and passage branches of the live job from one parsed visit stream."""
    return [
        publish_complete(hourly_delay_stream(visits), delays_table, f"{checkpoint_root}/delays",
                         delay_trigger),
        publish_complete(passage_times(visits), passages_table, f"{checkpoint_root}/passages",
                         passage_trigger),
    ]


def await_all(queries: list[StreamingQuery], poll_s: int = 1) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error.

    For continuous triggers this returns only on failure, which then stops the
    whole job instead of leaving the surviving branch running unnoticed.
    """
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            running = [q for q in queries if q.isActive]
            if not running:
                for q in queries:
                    if q.exception() is not None:
                        raise q.exception()
                return
            running[0].awaitTermination(poll_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def create_changelog_table(spark: SparkSession, table: str, location: str) -> None:
    """Managed Parquet changelog table, one partition per micro-batch."""
    spark_schema = "batch_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                   for f in HOURLY_DELAYS.fields)
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({spark_schema}) USING parquet PARTITIONED BY (batch_id) "
                  f"COMMENT 'Hourly worst-delay rows touched by each micro-batch' LOCATION '{location}'")


def _changelog_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = spark.table(table).columns
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*order)
        catalog.overwrite_partitions(rows, table)
    return write


# Settings of the update-mode changelog queries: batch ids count input batches only
# (no extra empty micro-batches), and a batch drops rows behind its own watermark
# (the greatest record time of all earlier batches minus the delay) rather than
# the previous batch's, which Spark uses only to support chains of stateful
# operators; these queries have a single one.
CHANGELOG_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def _start_with(spark: SparkSession, settings: dict, writer) -> StreamingQuery:
    """Start ``writer`` under ``settings``, then restore the session's own values.

    A streaming query copies the session configuration when it starts, so the
    settings stay with the query without leaking into the caller's session.
    """
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_changelog_job(visits: DataFrame, table: str, checkpoint: str,
                        trigger: dict = DELAY_TRIGGER) -> StreamingQuery:
    """Update-mode hourly worst delays appended per micro-batch under its ``batch_id``.

    Runs under ``CHANGELOG_SETTINGS``, so every ``batch_id`` is one input batch.
    """
    writer = (hourly_delay_stream(visits).writeStream.outputMode("update")
              .foreachBatch(_changelog_writer(table))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return _start_with(visits.sparkSession, CHANGELOG_SETTINGS, writer)


def start_memory_snapshot(result: DataFrame, name: str, trigger: dict = DELAY_TRIGGER) -> StreamingQuery:
    """Keep the whole current result queryable as ``name``, replaced on every trigger (complete mode).

    The table lives on the driver, so this is for inspection of small results.
    """
    return (result.writeStream.outputMode("complete").format("memory").queryName(name)
            .trigger(**trigger).start())


def start_memory_changelog(visits: DataFrame, name: str, trigger: dict = DELAY_TRIGGER) -> StreamingQuery:
    """Update-mode hourly worst delays appended to the in-memory table ``name``."""
    writer = (hourly_delay_stream(visits).writeStream.outputMode("update").format("memory")
              .queryName(name).trigger(**trigger))
    return _start_with(visits.sparkSession, CHANGELOG_SETTINGS, writer)


def start_visits_ingest(messages: DataFrame, visits_path: str, quarantine_path: str, checkpoint_root: str,
                        trigger: dict = DELAY_TRIGGER) -> list[StreamingQuery]:
    """Append visits and quarantined records to Parquet folders through the exactly-once file sink.

    ``messages`` must carry ``partition`` and ``offset`` (``keep_position=True``).
    """
    visits = flatten_visits(messages.drop("partition", "offset"))
    quarantined = quarantine_records(messages)
    return [
        visits.writeStream.format("parquet").outputMode("append").option("path", visits_path)
        .option("checkpointLocation", f"{checkpoint_root}/visits").trigger(**trigger).start(),
        quarantined.writeStream.format("parquet").outputMode("append").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine").trigger(**trigger).start(),
    ]


def start_watched_delays(visits: DataFrame, watch_list: DataFrame, table: str, checkpoint: str,
                         trigger: dict = DELAY_TRIGGER) -> StreamingQuery:
    """Live hourly worst delays at watched stops, the watch list joined as a static table."""
    watched = restrict_to_stops(visits, watch_list)
    return publish_complete(hourly_delay_stream(watched), table, checkpoint, trigger)


def daily_passage_stream(visits: DataFrame) -> DataFrame:
    """Streaming passage times per ingest day (UTC), the day as ``ingest_day`` text."""
    grouped = (visits.groupBy(F.window("ingest_ts", DAY).alias("window"), *PASSAGE_KEYS)
               .agg(F.max("expected_departure_s").alias("expected_departure_s"),
                    F.max("expected_arrival_s").alias("expected_arrival_s")))
    return grouped.select(*PASSAGE_COLUMNS, F.substring(utc_text(F.col("window")["start"]), 1, 10)
                          .alias("ingest_day"))


def create_passage_changelog_table(spark: SparkSession, table: str, location: str) -> None:
    """Managed Parquet changelog of daily passage times, one partition per micro-batch."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PASSAGES.fields)
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} (batch_id bigint, {cols}, ingest_day string) USING parquet "
                  f"PARTITIONED BY (batch_id) COMMENT 'Daily passage times touched by each micro-batch' "
                  f"LOCATION '{location}'")


def start_passage_changelog(visits: DataFrame, table: str, checkpoint: str,
                            trigger: dict = PASSAGE_TRIGGER) -> StreamingQuery:
    """Update-mode daily passage times appended per micro-batch under its ``batch_id``."""
    writer = (daily_passage_stream(visits).writeStream.outputMode("update")
              .foreachBatch(_changelog_writer(table))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return _start_with(visits.sparkSession, CHANGELOG_SETTINGS, writer)


def compact_passage_changelog(changelog: DataFrame) -> DataFrame:
    """Fold a passage changelog to one row per (journey, stop name, headsign): greatest times."""
    return (changelog.groupBy(*PASSAGE_KEYS)
            .agg(F.max("expected_departure_s").alias("expected_departure_s"),
                 F.max("expected_arrival_s").alias("expected_arrival_s"))
            .select(*PASSAGE_COLUMNS))
