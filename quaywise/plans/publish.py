"""Batch jobs that write durable tables: publishing, ingest, envelope packing, upserts.

Every job writes under a fresh folder of the session's shared work folder
(``spark.checkpoint.dir``) and returns what it wrote, read back from storage. Without a table name each run publishes
under a new one, so results returned earlier stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.operators import delays, polls, quantiles
from quaywise.plans import feed
from quaywise.session import new_job_dir, new_table_name
from quaywise.sources import catalog, tables
from quaywise.sources.feed import write_messages
from quaywise.sources.schema import DELAY_SUMMARIES, HOURLY_COLUMNS, HOURLY_DELAYS, PASSAGES, VISIT_COLUMNS, VISITS

DELAYS_TABLE = "hourly_delays"
PASSAGES_TABLE = "passages"
DELAYS_COMMENT = "Worst departure delay per ingest hour, journey, stop id, stop name and headsign"
PASSAGES_COMMENT = "Greatest predicted departure and arrival per journey, stop name and headsign"


def publish_table(spark: SparkSession, df: DataFrame, table: str, schema, comment: str,
                  layout: str = "delimited") -> DataFrame:
    """Create the table if absent, replace its contents with ``df`` by position, read it back.

    ``layout="delimited"`` is the comma-separated text that reporting tools read;
    ``layout="parquet"`` is the columnar choice for large results (pruning and
    predicate pushdown for readers), with the same columns and semantics.
    """
    location = new_job_dir(spark, table)
    if layout == "parquet":
        catalog.create_managed_table(spark, table, schema, comment, location=location)
    else:
        catalog.create_delimited_table(spark, table, schema, location, comment)
    catalog.publish_snapshot(df, table)
    return catalog.scan_table(spark, table)


def publish_delay_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the current hourly delays of the feed into the delimited delays table."""
    return publish_table(spark, feed.hourly_max_delay(spark, tables_dir), table or new_table_name(DELAYS_TABLE), HOURLY_DELAYS,
                         DELAYS_COMMENT)


def publish_passage_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the current passage times of the feed into the delimited passages table."""
    return publish_table(spark, feed.passage_times(spark, tables_dir), table or new_table_name(PASSAGES_TABLE), PASSAGES,
                         PASSAGES_COMMENT)


def delay_quantiles(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Typical and bad delays per station, by hour and for all hours together.

    Stores one small summary per station and hour and answers from the stored summaries alone.
    """
    hourly = delays.compact_changelog(tables.delay_changelog(spark, tables_dir))
    stored = publish_table(spark, quantiles.summarise_delays(hourly), table or new_table_name("delay_summaries"),
                           DELAY_SUMMARIES, "Mergeable summaries of hourly delays per station and hour", layout="parquet")
    return quantiles.delay_quantiles(stored)


def flatten_feed_job(spark: SparkSession, tables_dir: str, visits_table: str | None = None,
                     quarantine_table: str | None = None) -> DataFrame:
    """Batch ingest: feed records -> visits table (replaced on rerun) + quarantine table.

    Malformed, NULL or empty messages never fail the job; records yielding no
    visit go to the quarantine table with their reason. Returns the visits table.
    """
    root = new_job_dir(spark, "flatten_feed")
    visits_table = visits_table or new_table_name("feed_visits")
    quarantine_table = quarantine_table or new_table_name("feed_quarantine")
    catalog.create_managed_table(spark, visits_table, VISITS, "Typed stop visits flattened from the feed",
                                 location=f"{root}/visits")
    quarantine_schema = "partition int, offset bigint, ingest_ts timestamp, reason string"
    if not spark.catalog.tableExists(quarantine_table):
        spark.sql(f"CREATE TABLE {quarantine_table} ({quarantine_schema}) USING parquet "
                  f"COMMENT 'Feed records that yield no visit, with the reason' "
                  f"LOCATION '{root}/quarantine'")
    catalog.publish_snapshot(feed.visits(spark, tables_dir), visits_table)
    catalog.publish_snapshot(feed.quarantine_feed_records(spark, tables_dir), quarantine_table)
    return catalog.scan_table(spark, visits_table).select(*VISIT_COLUMNS)


def _header(name: str, value) -> F.Column:
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def _header_value(name: str) -> F.Column:
    return F.filter("headers", lambda h: h["key"] == F.lit(name))[0]["value"].cast("string")


def pack_feed_job(spark: SparkSession, tables_dir: str, topic: str = "stop-monitoring",
                  sink: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Gather each sweep's poll responses into one envelope and publish it as a keyless record.

    The sweep id and response count travel as record headers. With the default
    folder topic the published records are read back and returned as
    ``(sweep_id, ingest_ts, response_count, value)``.
    """
    envelopes = polls.pack_envelopes(tables.stop_responses(spark, tables_dir))
    records = envelopes.select(
        F.col("value"), F.col("ingest_ts").alias("timestamp"),
        F.array(_header("sweep_id", F.col("sweep_id")),
                _header("response_count", F.col("response_count"))).alias("headers"))
    folder = sink or f"{new_job_dir(spark, 'pack_feed')}/topic"
    write_messages(records, folder, topic, fmt=fmt)
    back = spark.read.parquet(folder)
    return back.select(
        _header_value("sweep_id").cast("bigint").alias("sweep_id"),
        F.col("timestamp").alias("ingest_ts"),
        _header_value("response_count").cast("int").alias("response_count"),
        F.col("value").cast("string").alias("value"))


def create_compacted_table(spark: SparkSession, table: str, location: str) -> None:
    """Parquet table of compacted hourly delays, partitioned by hour for incremental merges."""
    catalog.create_managed_table(spark, table, HOURLY_DELAYS,
                                 "Hourly worst delay per key, compacted from the changelog",
                                 partition_by=["window_start"], location=location)


def merge_into_compacted(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Upsert changelog rows into the compacted table, keeping each key's greatest delay.

    Only the hours present in ``incoming`` are read and rewritten (dynamic
    partition overwrite); merging the same rows again, or in another order,
    changes nothing: the fold is ``max`` and NULL loses to any value.
    """
    catalog.merge_max(delays.compact_changelog(incoming), table,
                      keys=[c for c in HOURLY_COLUMNS if c not in ("window_start", "delay_s")],
                      values=["delay_s"], partition_col="window_start")


def merge_delay_changelog(spark: SparkSession, tables_dir: str, first_run_below_batch: int = 90) -> DataFrame:
    """Two incremental merges: batches below ``first_run_below_batch``, then every batch again.

    Returns the compacted table after the second run, which equals compacting
    the whole changelog at once.
    """
    table = f"compacted_delays_{uuid.uuid4().hex[:12]}"
    create_compacted_table(spark, table, f"{new_job_dir(spark, 'compacted_delays')}/table")
    changelog = tables.delay_changelog(spark, tables_dir)
    merge_into_compacted(spark, changelog.where(F.col("batch_id") < first_run_below_batch), table)
    merge_into_compacted(spark, changelog, table)
    return spark.table(table).select(*HOURLY_COLUMNS)

