"""Station displays, waiting times and punctuality from the latest known state of each call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.operators import calls
from quaywise.operators.flatten import flatten_visits
from quaywise.plans import feed


def departure_board(spark: SparkSession, tables_dir: str, as_of_s: int = feed.DEFAULT_AS_OF_S) -> DataFrame:
    """Every train still to leave each stop at ``as_of_s``, as it was known then.

    Later records are left out before their messages are parsed.
    """
    known = feed.messages(spark, tables_dir).where(F.col("ingest_ts") <= F.timestamp_seconds(F.lit(as_of_s)))
    return calls.departure_board(flatten_visits(known), as_of_s)


def station_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait for the next train per station, headsign and hour."""
    return calls.station_wait_times(feed.visits(spark, tables_dir))


def line_punctuality(spark: SparkSession, tables_dir: str, late_s: int = 300) -> DataFrame:
    """Punctuality per line and timetabled hour."""
    return calls.line_punctuality(flatten_visits(feed.messages(spark, tables_dir), details=True), late_s)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

def latest_calls_sql(columns: list[str], visits: str = "visits") -> str:
    """One row per call with the latest known value of each column."""
    picked = ",\n  ".join(f"first({c} ORDER BY ingest_ts DESC, {c} DESC) FILTER ({c} IS NOT NULL) AS {c}" for c in columns)
    return f"""
SELECT journey_ref, stop_ref, {picked}
FROM {visits} WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL GROUP BY journey_ref, stop_ref"""


_TIMED = ["stop_name", "destination", "aimed_departure_s", "expected_departure_s"]

DEPARTURE_BOARD_SQL = feed.FEED_VISITS_CTE + f""",
known AS (SELECT * FROM visits WHERE epoch(ingest_ts) <= {feed.DEFAULT_AS_OF_S}),
calls AS (SELECT *, coalesce(expected_departure_s, aimed_departure_s) AS departure_s FROM ({latest_calls_sql(_TIMED, 'known')}))
SELECT stop_ref, journey_ref, stop_name, destination, aimed_departure_s, expected_departure_s, departure_s,
       CAST(row_number() OVER (PARTITION BY stop_ref ORDER BY departure_s, journey_ref) AS INTEGER) AS board_rank
FROM calls WHERE departure_s >= {feed.DEFAULT_AS_OF_S}"""

STATION_WAIT_TIMES_SQL = feed.FEED_VISITS_CTE + f""",
seconds AS (SELECT DISTINCT stop_name, destination, coalesce(expected_departure_s, aimed_departure_s) AS s
            FROM ({latest_calls_sql(_TIMED)}) WHERE s IS NOT NULL),
gaps AS (SELECT *, s - lag(s) OVER (PARTITION BY stop_name, destination ORDER BY s) AS gap FROM seconds)
SELECT stop_name, destination, strftime(make_timestamp((s - s % 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS hour_start,
       count(*) AS gaps, avg(gap) AS mean_gap_s, sum(gap * gap) / (2 * sum(gap)) AS mean_wait_s
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL"""

# The visits' line and timetabled arrival travel with them from the picked leaves on.
DETAILED_VISITS_CTE = (feed.FEED_VISITS_CTE
                       .replace("AS journey_ref,\n", """AS journey_ref,
    json_extract_string(vv, '$.MonitoredVehicleJourney.LineRef.value') AS line_ref,
    json_extract_string(vv, '$.MonitoredVehicleJourney.MonitoredCall.AimedArrivalTime') AS aa,
""", 1)
                       .replace("SELECT journey_ref, stop_ref,",
                                f"SELECT line_ref, {feed.ISO_EPOCH_SQL.format(t='aa')} AS aimed_arrival_s, journey_ref, stop_ref,", 1))

LINE_PUNCTUALITY_SQL = DETAILED_VISITS_CTE + f""",
calls AS ({latest_calls_sql(['line_ref', 'aimed_departure_s', 'expected_departure_s'])}),
delays AS (SELECT *, expected_departure_s - aimed_departure_s AS d, aimed_departure_s AS a FROM calls WHERE a IS NOT NULL)
SELECT line_ref, strftime(make_timestamp((a - a % 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS hour_start,
       count(*) AS departures, count(d) AS predicted, avg(d) AS mean_delay_s,
       avg(CASE WHEN d >= 300 THEN 1.0 WHEN d IS NOT NULL THEN 0.0 END) AS late_share
FROM delays GROUP BY ALL"""
