"""Position reports over the published passages table of a tables folder.

Positions depend on the clock, so they are computed in batch over a passages
snapshot at a given instant (epoch seconds), resolved once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywise.operators import positions, reports
from quaywise.sources import tables

DEFAULT_AS_OF_S = 1773043200  # 2026-03-09 08:00:00 UTC
TIMELINE_START_S = 1773036000  # 2026-03-09 06:00:00 UTC
TIMELINE_END_S = 1773050400  # 2026-03-09 10:00:00 UTC


def last_departure(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Greatest predicted departure before ``as_of_s`` per journey."""
    return positions.last_departure(tables.passage_snapshot(spark, tables_dir), as_of_s)


def first_arrival(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Smallest predicted arrival after ``as_of_s`` per journey."""
    return positions.first_arrival(tables.passage_snapshot(spark, tables_dir), as_of_s)


def previous_stop(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """The stop(s) each journey left last before ``as_of_s``."""
    return positions.previous_stops(tables.passage_snapshot(spark, tables_dir), [as_of_s])


def next_stop(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """The stop(s) each journey reaches next after ``as_of_s``, by predicted arrival."""
    return (positions.next_stops(tables.passage_snapshot(spark, tables_dir), [as_of_s])
            .drop("as_of_s"))


def current_leg_positions(spark: SparkSession, tables_dir: str,
                          as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Each running train's leg and share of it elapsed at ``as_of_s``."""
    return positions.positions_at(tables.passage_snapshot(spark, tables_dir), [as_of_s])


def progress_by_leg(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Summed progress per (destination, from_stop, to_stop) at ``as_of_s``."""
    return reports.progress_by_leg(current_leg_positions(spark, tables_dir, as_of_s))


def leg_record_count(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Number of position records per (destination, from_stop, to_stop) at ``as_of_s``."""
    return reports.record_count(current_leg_positions(spark, tables_dir, as_of_s), ("destination", "from_stop", "to_stop"))


def ordered_leg_report(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """The leg report in its default order, as ``leg_rank``."""
    return reports.ordered_leg_report(progress_by_leg(spark, tables_dir, as_of_s))


def positions_timeline(spark: SparkSession, tables_dir: str, start_s: int = TIMELINE_START_S,
                       end_s: int = TIMELINE_END_S, step_s: int = 900) -> DataFrame:
    """Every train's current leg at each instant from ``start_s`` to ``end_s``, ``step_s`` apart."""
    instants = positions.quarter_hours(start_s, end_s, step_s)
    return positions.positions_at(tables.passage_snapshot(spark, tables_dir), instants)



# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

LAST_DEPARTURE_SQL = f"""
SELECT journey_ref, max(expected_departure_s) AS expected_departure_s FROM passage_snapshot
WHERE expected_departure_s < {DEFAULT_AS_OF_S} GROUP BY journey_ref"""

FIRST_ARRIVAL_SQL = f"""
SELECT journey_ref, min(expected_arrival_s) AS expected_arrival_s FROM passage_snapshot
WHERE expected_arrival_s > {DEFAULT_AS_OF_S} GROUP BY journey_ref"""

PREVIOUS_STOP_SQL = f"""
SELECT journey_ref, stop_name, destination, expected_departure_s, CAST({DEFAULT_AS_OF_S} AS BIGINT) AS as_of_s
FROM passage_snapshot WHERE journey_ref IS NOT NULL AND expected_departure_s < {DEFAULT_AS_OF_S}
QUALIFY expected_departure_s = max(expected_departure_s) OVER (PARTITION BY journey_ref)"""

NEXT_STOP_SQL = f"""
SELECT journey_ref, stop_name, destination, expected_arrival_s
FROM passage_snapshot WHERE journey_ref IS NOT NULL AND expected_arrival_s > {DEFAULT_AS_OF_S}
QUALIFY expected_arrival_s = min(expected_arrival_s) OVER (PARTITION BY journey_ref)"""


def _positions_sql(as_of_s: int) -> str:
    return f"""
WITH prev AS (
  SELECT * FROM passage_snapshot WHERE journey_ref IS NOT NULL AND expected_departure_s < {as_of_s}
  QUALIFY expected_departure_s = max(expected_departure_s) OVER (PARTITION BY journey_ref)
), nxt AS (
  SELECT * FROM passage_snapshot WHERE journey_ref IS NOT NULL AND expected_arrival_s > {as_of_s}
  QUALIFY expected_arrival_s = min(expected_arrival_s) OVER (PARTITION BY journey_ref)
)
SELECT prev.journey_ref, prev.stop_name AS from_stop, prev.destination, prev.expected_departure_s,
       CAST({as_of_s} AS BIGINT) AS as_of_s, nxt.stop_name AS to_stop, nxt.destination AS next_destination,
       nxt.expected_arrival_s,
       CAST(100 * ({as_of_s} - prev.expected_departure_s) AS DOUBLE)
         / CAST(nxt.expected_arrival_s - prev.expected_departure_s AS DOUBLE) AS progress_pct
FROM prev JOIN nxt USING (journey_ref)"""


CURRENT_LEG_POSITIONS_SQL = _positions_sql(DEFAULT_AS_OF_S)

PROGRESS_BY_LEG_SQL = f"""
SELECT destination, from_stop, to_stop, sum(progress_pct) AS progress_sum
FROM ({CURRENT_LEG_POSITIONS_SQL}) p GROUP BY ALL"""

LEG_RECORD_COUNT_SQL = f"""
SELECT destination, from_stop, to_stop, count(*) AS records FROM ({CURRENT_LEG_POSITIONS_SQL}) p GROUP BY ALL"""

ORDERED_LEG_REPORT_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY destination ASC NULLS FIRST, from_stop ASC NULLS FIRST,
                                  to_stop ASC NULLS FIRST) AS INTEGER) AS leg_rank
FROM ({PROGRESS_BY_LEG_SQL}) l"""

POSITIONS_TIMELINE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_positions_sql(t)}) p{i}"
    for i, t in enumerate(range(TIMELINE_START_S, TIMELINE_END_S + 1, 900)))
