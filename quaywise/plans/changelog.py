"""Delay reports over the update-mode delay changelog of a tables folder.

The changelog repeats a key in every micro-batch that touched it (and some
batches were written twice), so every report first compacts it to one row per
key with its greatest delay; averaging the raw changelog would count keys many
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywise.operators import delays, reports
from quaywise.sources import tables

DEFAULT_SORT_HOUR = "2026-03-09 08:00:00"
# The hour filter's saved selection: the two morning peak hours.
PEAK_HOURS = ["2026-03-09 07:00:00", "2026-03-09 08:00:00"]


def compact_delay_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly worst-delay row per key of the changelog."""
    return delays.compact_changelog(tables.delay_changelog(spark, tables_dir))


def avg_delay_by_station_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly worst delay per station name and hour."""
    return reports.avg_delay_by_station_hour(compact_delay_changelog(spark, tables_dir))


def avg_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly worst delay per hour over all stops."""
    return reports.avg_delay_by_hour(compact_delay_changelog(spark, tables_dir))


def ordered_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-by-hour report with its default order as ``hour_rank``."""
    return reports.ordered_hour_report(avg_delay_by_hour(spark, tables_dir))


def hour_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hours of the hourly delays: the hour filter's choices."""
    return reports.hour_members(compact_delay_changelog(spark, tables_dir))


def station_hour_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of hourly delay records per station name and hour."""
    return reports.record_count(compact_delay_changelog(spark, tables_dir))


def order_stations_by_hour(spark: SparkSession, tables_dir: str,
                           sort_hour: str = DEFAULT_SORT_HOUR) -> DataFrame:
    """Station-by-hour cells with each station's rank in ``sort_hour``."""
    cells = avg_delay_by_station_hour(spark, tables_dir)
    return reports.order_stations_by_hour(cells, sort_hour)


def filter_hours(spark: SparkSession, tables_dir: str,
                 hours: list[str] | None = tuple(PEAK_HOURS)) -> DataFrame:
    """Hourly delay rows of the chosen hours (the peak hours by default, all rows for ``None``)."""
    return delays.filter_hours(compact_delay_changelog(spark, tables_dir), hours)


def station_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosstab of the compacted hourly delays: stations and days as rows, hours of the day as columns."""
    return reports.station_hour_matrix(avg_delay_by_station_hour(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

COMPACT_DELAY_CHANGELOG_SQL = """
SELECT window_start, window_end, journey_ref, stop_ref, stop_name, destination, max(delay_s) AS delay_s
FROM delay_changelog GROUP BY ALL"""

AVG_DELAY_BY_STATION_HOUR_SQL = f"""
SELECT stop_name, window_start, avg(delay_s) AS avg_delay FROM ({COMPACT_DELAY_CHANGELOG_SQL}) h GROUP BY ALL"""

AVG_DELAY_BY_HOUR_SQL = f"""
SELECT window_start, avg(delay_s) AS avg_delay FROM ({COMPACT_DELAY_CHANGELOG_SQL}) h GROUP BY ALL"""

ORDERED_HOUR_REPORT_SQL = f"""
SELECT window_start, avg_delay, CAST(row_number() OVER (ORDER BY window_start ASC NULLS FIRST) AS INTEGER)
  AS hour_rank
FROM ({AVG_DELAY_BY_HOUR_SQL}) x"""

HOUR_MEMBERS_SQL = f"""
SELECT window_start, max(window_end) AS window_end FROM ({COMPACT_DELAY_CHANGELOG_SQL}) h GROUP BY ALL"""

STATION_HOUR_RECORD_COUNT_SQL = f"""
SELECT stop_name, window_start, count(*) AS records FROM ({COMPACT_DELAY_CHANGELOG_SQL}) h GROUP BY ALL"""

ORDER_STATIONS_BY_HOUR_SQL = f"""
WITH cells AS ({AVG_DELAY_BY_STATION_HOUR_SQL}),
keyed AS (SELECT stop_name, max(CASE WHEN window_start = '{DEFAULT_SORT_HOUR}' THEN avg_delay END) AS k
          FROM cells GROUP BY stop_name),
ranked AS (SELECT stop_name, row_number() OVER (ORDER BY k DESC NULLS LAST, stop_name ASC NULLS LAST) AS r
           FROM keyed)
SELECT c.stop_name, c.window_start, c.avg_delay, CAST(r.r AS INTEGER) AS station_rank
FROM cells c JOIN ranked r ON c.stop_name IS NOT DISTINCT FROM r.stop_name"""

FILTER_HOURS_SQL = f"""
SELECT * FROM ({COMPACT_DELAY_CHANGELOG_SQL}) h
WHERE window_start IN ({", ".join(f"'{h}'" for h in PEAK_HOURS)})"""

STATION_HOUR_MATRIX_SQL = f"""
WITH means AS ({AVG_DELAY_BY_STATION_HOUR_SQL}), cells AS (
    SELECT stop_name, window_start[1:10] AS day, coalesce(window_start[12:13], 'unknown') AS hour, avg_delay FROM means)
PIVOT cells ON hour IN {reports.HOURS_OF_DAY} USING first(avg_delay) GROUP BY stop_name, day"""
