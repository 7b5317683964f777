"""Incidents, missed connections, and the repair of delays that landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.operators import delays, disruptions
from quaywise.operators.flatten import flatten_visits
from quaywise.operators.lateness import late_records
from quaywise.operators.lineage import materialize
from quaywise.plans import feed
from quaywise.plans.boards import DETAILED_VISITS_CTE, latest_calls_sql
from quaywise.plans.publish import create_compacted_table, merge_into_compacted
from quaywise.session import new_job_dir, new_table_name
from quaywise.sources import catalog, tables
from quaywise.sources.feed import decode_messages
from quaywise.sources.schema import HOURLY_COLUMNS, HOURLY_KEYS


def disruption_incidents(spark: SparkSession, tables_dir: str, late_s: int = 300, quiet_s: int = 900) -> DataFrame:
    """Runs of late trains per line, with their extent."""
    return disruptions.disruption_incidents(flatten_visits(feed.messages(spark, tables_dir), details=True), late_s, quiet_s)


def missed_connections(spark: SparkSession, tables_dir: str, min_change_s: int = 120, max_wait_s: int = 900) -> DataFrame:
    """Planned changes of train per stop and pair of headsigns, and how many were missed."""
    visits = flatten_visits(feed.messages(spark, tables_dir), details=True)
    return disruptions.missed_connections(visits, min_change_s, max_wait_s)


def repair_delays(missing: DataFrame, table: str) -> DataFrame:
    """Merge hourly delays that a stream dropped into its table; return what had to be corrected.

    Only the hours of ``missing`` are compared and only those with corrections are written, so
    a second repair returns no row and leaves the files alone. ``correction`` is ``added`` for
    a key the table lacked, else ``raised``; ``live_delay_s`` is the value before.
    """
    keys = ["window_start", "window_end", *HOURLY_KEYS]
    live = missing.sparkSession.table(table).join(missing.select("window_start").distinct(), "window_start", "left_semi")
    both = (live.select(*keys, F.col("delay_s").alias("live_delay_s"), F.lit(None).cast("long").alias("delay_s"), F.lit(1).alias("live"))
            .unionByName(missing.select(*keys, F.lit(None).cast("long").alias("live_delay_s"), "delay_s", F.lit(0).alias("live"))))
    folded = both.groupBy(*keys).agg(F.max("live_delay_s").alias("live_delay_s"), F.max("delay_s").alias("delay_s"),
                                     F.max("live").alias("live"))
    higher = F.col("delay_s").isNotNull() & F.coalesce(F.col("delay_s") > F.col("live_delay_s"), F.lit(True))
    corrections = materialize(folded.where((F.col("live") == 0) | higher).select(
        *keys, F.when(F.col("live") == 0, "added").otherwise("raised").alias("correction"), "live_delay_s", "delay_s"))
    if not corrections.isEmpty():
        merge_into_compacted(missing.sparkSession, corrections, table)
    return corrections


def repair_late_delays_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Bring the standby poller's live delay table up to date with what landed too late for it.

    The live table holds what a stream keeps that closes an hour once newer visits have passed it.
    Only the dropped records are read again for the repair.
    """
    table = table or new_table_name("live_delays")
    messages = decode_messages(tables.relay_records(spark, tables_dir), keep_position=True)
    late = materialize(late_records(messages).select("partition", "offset"))
    position = ["partition", "offset"]
    create_compacted_table(spark, table, f"{new_job_dir(spark, 'live_delays')}/table")
    kept = delays.hourly_max_delay(flatten_visits(messages.join(late, position, "left_anti")))
    catalog.overwrite_partitions(kept.select(*spark.table(table).columns), table)
    missing = materialize(delays.hourly_max_delay(flatten_visits(messages.join(late, position, "left_semi"))))
    return repair_delays(missing, table)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

DISRUPTION_INCIDENTS_SQL = DETAILED_VISITS_CTE + f""",
calls AS ({latest_calls_sql(['line_ref', 'aimed_departure_s', 'expected_departure_s'])}),
late AS (SELECT *, aimed_departure_s AS s, expected_departure_s - aimed_departure_s AS d FROM calls WHERE d >= 300),
gaps AS (SELECT *, CASE WHEN s - lag(s) OVER w <= 900 THEN 0 ELSE 1 END AS begins FROM late WINDOW w AS (PARTITION BY line_ref ORDER BY s)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY line_ref ORDER BY s) AS incident FROM gaps)
SELECT line_ref, min(s) AS started_s, max(s) AS ended_s, count(*) AS late_calls, count(DISTINCT journey_ref) AS trains,
       count(DISTINCT stop_ref) AS stops, max(d) AS worst_delay_s
FROM numbered GROUP BY line_ref, incident"""

MISSED_CONNECTIONS_SQL = DETAILED_VISITS_CTE + f""",
calls AS ({latest_calls_sql(['destination', 'aimed_arrival_s', 'expected_arrival_s', 'aimed_departure_s', 'expected_departure_s'])})
SELECT a.stop_ref, a.destination AS from_destination, b.destination AS to_destination, count(*) AS connections,
       count(*) FILTER (coalesce(b.expected_departure_s, b.aimed_departure_s)
                        - coalesce(a.expected_arrival_s, a.aimed_arrival_s) < 120) AS missed
FROM calls a JOIN calls b ON a.stop_ref = b.stop_ref AND a.journey_ref <> b.journey_ref AND a.destination <> b.destination
 AND b.aimed_departure_s - a.aimed_arrival_s BETWEEN 120 AND 900
GROUP BY ALL"""

_SAME_KEY = " AND ".join(f"c.{key} IS NOT DISTINCT FROM l.{key}" for key in HOURLY_COLUMNS[:-1])

REPAIR_LATE_DELAYS_SQL = f"""
WITH live AS (
  SELECT {', '.join(HOURLY_COLUMNS[:-1])}, max(delay_s) AS live_delay_s, true AS found
  FROM ({feed.CHANGELOG_DELAY_JOB_SQL}) GROUP BY ALL
), complete AS ({feed.HOURLY_MAX_DELAY_SQL})
SELECT c.* EXCLUDE (delay_s), CASE WHEN l.found THEN 'raised' ELSE 'added' END AS correction, l.live_delay_s, c.delay_s
FROM complete c LEFT JOIN live l ON {_SAME_KEY}
WHERE l.found IS NULL OR c.delay_s IS DISTINCT FROM l.live_delay_s""".replace("feed_records", "relay_records")
