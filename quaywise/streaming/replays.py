"""Run the streaming jobs over a tables folder's feed, read as a stream, to completion.

The ``feed_records`` dataset of a tables folder is read through the file stream
source (the same fixed record schema as Kafka) and each job runs with an
``availableNow`` trigger, so it processes everything present and stops. The
jobs' outputs are then read back from their durable tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywise.plans.publish import PASSAGES_COMMENT, DELAYS_COMMENT
from quaywise.session import new_job_dir, new_table_name
from quaywise.sources import catalog, tables
from quaywise.sources.schema import HOURLY_COLUMNS, HOURLY_DELAYS, PASSAGE_COLUMNS, PASSAGES, VISIT_COLUMNS
from quaywise.streaming import jobs, revisions

REPLAY = {"availableNow": True}


def feed_source(spark: SparkSession, tables_dir: str) -> tuple[str, dict]:
    """Path and file-stream options that select the feed records of a tables folder.

    A dataset of part files is a folder and streamed as such. A single file can not be
    named as a stream's source, so its folder is, with a filter for the file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, "feed_records"))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return tables.table_path(tables_dir, "feed_records"), {}
    return tables_dir, {"pathGlobFilter": "feed_records.parquet", "recursiveFileLookup": "false"}


def feed_visit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of the folder's feed records, as a stream with the 10-second watermark."""
    return jobs.feed_visits(spark, *feed_source(spark, tables_dir))


def run_live_jobs(spark: SparkSession, tables_dir: str, delays_table: str | None = None,
                  passages_table: str | None = None, checkpoint_root: str | None = None,
                  trigger: dict = REPLAY) -> tuple[str, str]:
    """Run both live branches over the folder's feed; return the two published table names."""
    root = checkpoint_root or new_job_dir(spark, "live_jobs")
    delays_table = delays_table or new_table_name("live_hourly_delays")
    passages_table = passages_table or new_table_name("live_passages")
    catalog.create_delimited_table(spark, delays_table, HOURLY_DELAYS, f"{root}/{delays_table}",
                                   DELAYS_COMMENT)
    catalog.create_delimited_table(spark, passages_table, PASSAGES, f"{root}/{passages_table}",
                                   PASSAGES_COMMENT)
    visits = feed_visit_stream(spark, tables_dir)
    jobs.await_all(jobs.start_live_jobs(visits, delays_table, passages_table, f"{root}/checkpoints",
                                        trigger, trigger))
    return delays_table, passages_table


def live_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's delay branch; returns the published hourly delays table."""
    delays_table, _ = run_live_jobs(spark, tables_dir)
    return catalog.scan_table(spark, delays_table).select(*HOURLY_COLUMNS)


def live_passage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's passage branch; returns the published passages table."""
    _, passages_table = run_live_jobs(spark, tables_dir)
    return catalog.scan_table(spark, passages_table).select(*PASSAGE_COLUMNS)


def stream_watched_delays(spark: SparkSession, tables_dir: str,
                          table: str | None = None) -> DataFrame:
    """Live hourly worst delays at watched stops; returns the published table."""
    root = new_job_dir(spark, "watched_delays")
    table = table or new_table_name("watched_hourly_delays")
    catalog.create_delimited_table(spark, table, HOURLY_DELAYS, f"{root}/{table}", DELAYS_COMMENT)
    query = jobs.start_watched_delays(feed_visit_stream(spark, tables_dir),
                                      tables.watch_stops(spark, tables_dir), table,
                                      f"{root}/checkpoint", REPLAY)
    jobs.await_all([query])
    return catalog.scan_table(spark, table).select(*HOURLY_COLUMNS)


def stream_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of visits (and quarantined records) into Parquet folders.

    The job is run, stopped, and restarted from its checkpoint; the restart finds
    every record already committed, so the returned visits hold each record's
    rows exactly once.
    """
    root = new_job_dir(spark, "visits_ingest")
    for _ in range(2):
        messages = jobs.feed_messages(spark, *feed_source(spark, tables_dir), keep_position=True)
        jobs.await_all(jobs.start_visits_ingest(messages, f"{root}/visits", f"{root}/quarantine",
                                                f"{root}/checkpoints", REPLAY))
    return spark.read.parquet(f"{root}/visits").select(*VISIT_COLUMNS)


def bounded_passage_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Passage times with bounded streaming state: daily update-mode changelog, folded on read."""
    root = new_job_dir(spark, "bounded_passages")
    table = table or f"passage_changelog_{root.rsplit('/', 1)[-1][:12]}"
    jobs.create_passage_changelog_table(spark, table, f"{root}/table")
    query = jobs.start_passage_changelog(feed_visit_stream(spark, tables_dir), table, f"{root}/checkpoint",
                                         REPLAY)
    jobs.await_all([query])
    return jobs.compact_passage_changelog(catalog.scan_table(spark, table))


def prediction_revisions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a train's predicted departure, as appended to a durable table by the stream."""
    root = new_job_dir(spark, "prediction_revisions")
    messages = jobs.feed_messages(spark, *feed_source(spark, tables_dir), keep_position=True)
    jobs.await_all([revisions.start_prediction_revisions(messages, f"{root}/revisions", f"{root}/checkpoint", REPLAY)])
    return spark.read.schema(revisions.REVISIONS).parquet(f"{root}/revisions")
