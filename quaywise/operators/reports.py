"""Report tables over hourly delays and positions.

Means are unweighted means of the hourly maxima, ignoring NULLs; the hour-level
mean pools every row of the hour and is not the mean of station means.
Stations are grouped by exact name, pooling stop ids that share it. All
aggregates are decomposable (sum/count/max), so partial aggregation runs before
the shuffle and a hot station or hour is just one more map-side group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.operators.lineage import materialize
from quaywise.operators.ranking import global_row_number

HOURS_OF_DAY = (*(f"{hour:02d}" for hour in range(24)), "unknown")


def avg_delay_by_station_hour(hourly: DataFrame) -> DataFrame:
    """Mean worst delay per (stop_name, window_start): the cells of the station-by-hour report."""
    return (hourly.groupBy("stop_name", "window_start")
            .agg(F.avg("delay_s").cast("double").alias("avg_delay")))


def avg_delay_by_hour(hourly: DataFrame) -> DataFrame:
    """Mean worst delay per hour over all stops and journeys."""
    return hourly.groupBy("window_start").agg(F.avg("delay_s").cast("double").alias("avg_delay"))


def hour_members(hourly: DataFrame) -> DataFrame:
    """The distinct hours present (with their end), the choices of the hour filter."""
    return hourly.groupBy("window_start").agg(F.max("window_end").alias("window_end"))


def record_count(hourly: DataFrame, keys: tuple[str, ...] = ("stop_name", "window_start")) -> DataFrame:
    """Number of hourly records per key, NULL delays included."""
    return hourly.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))


def station_ranks(cells: DataFrame, sort_hour: str) -> DataFrame:
    """One row per station with ``station_rank`` from its mean delay in ``sort_hour``.

    Descending mean delay; stations without a value in that hour come after;
    ties by name in code-point order (Spark compares UTF-8 bytes, which is
    code-point order); a NULL name sorts last.
    """
    keyed = (cells.groupBy("stop_name")
             .agg(F.max(F.when(F.col("window_start") == F.lit(sort_hour), F.col("avg_delay")))
                  .alias("_sort_key")))
    ranked = global_row_number(
        keyed, [F.col("_sort_key").desc_nulls_last(), F.col("stop_name").asc_nulls_last()],
        "station_rank")
    return ranked.select("stop_name", F.col("station_rank").cast("int").alias("station_rank"))


def order_stations_by_hour(cells: DataFrame, sort_hour: str) -> DataFrame:
    """Attach to every (station, hour) cell the station's rank in ``sort_hour``.

    The same rank holds for all hours of a station. The join back is on the
    station name with NULL-safe equality, since a NULL name is a station too.
    The cells (stations x hours, small) are checkpointed first so that the
    upstream aggregation runs once for both the ranking and the join.
    """
    cells = materialize(cells)
    ranks = station_ranks(cells, sort_hour).withColumnRenamed("stop_name", "_station")
    return (cells.join(ranks, cells["stop_name"].eqNullSafe(ranks["_station"]), "inner")
            .select("stop_name", "window_start", "avg_delay", "station_rank"))


def ordered_hour_report(hour_means: DataFrame) -> DataFrame:
    """Hour-by-hour report with ``hour_rank`` 1, 2, ... from the earliest hour."""
    ranked = global_row_number(hour_means, [F.col("window_start").asc_nulls_first()], "hour_rank")
    return ranked.withColumn("hour_rank", F.col("hour_rank").cast("int"))


def station_hour_matrix(cells: DataFrame, hours: tuple[str, ...] = HOURS_OF_DAY) -> DataFrame:
    """Crosstab: one row per station and day, one column per hour of the day, mean delay in the cells.

    The columns are fixed, so the table keeps its shape however long the history grows
    and Spark need not look for the hours first. A cell without an hour stands under
    ``unknown``, in the station's row without a day.
    """
    return (cells.select("stop_name", F.substring("window_start", 1, 10).alias("day"),
                         F.coalesce(F.substring("window_start", 12, 2), F.lit("unknown")).alias("hour"), "avg_delay")
            .groupBy("stop_name", "day").pivot("hour", list(hours)).agg(F.first("avg_delay")))


def progress_by_leg(positions: DataFrame) -> DataFrame:
    """Summed progress per (destination, from_stop, to_stop); the journey is not a key."""
    return (positions.groupBy("destination", "from_stop", "to_stop")
            .agg(F.sum("progress_pct").alias("progress_sum")))


def ordered_leg_report(legs: DataFrame) -> DataFrame:
    """The leg report with ``leg_rank`` in ascending (destination, from_stop, to_stop), NULL first."""
    ranked = global_row_number(
        legs, [F.col("destination").asc_nulls_first(), F.col("from_stop").asc_nulls_first(),
               F.col("to_stop").asc_nulls_first()], "leg_rank")
    return ranked.withColumn("leg_rank", F.col("leg_rank").cast("int"))
