"""Boards, waits and punctuality from the latest that is known of each call.

A *call* is one journey at one stop id. Each sweep reports it again, revised, so every column
takes its latest known value: the non-NULL value with the greatest ingest time, and the
greatest value where several share that time. All of it is one aggregate, folded map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywise.functions.times import epoch_utc_text
from quaywise.operators.lineage import materialize

CALL = ["journey_ref", "stop_ref"]
BOARD_COLUMNS = ["stop_ref", "journey_ref", "stop_name", "destination", "aimed_departure_s", "expected_departure_s",
                 "departure_s", "board_rank"]
HOUR_S = 3600


def latest(column: str) -> Column:
    """The latest known value of a column within a group."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("ingest_ts", column)))[column].alias(column)


def latest_calls(visits: DataFrame, columns: list[str]) -> DataFrame:
    """One row per call with the latest known value of each of ``columns``, NULL if never known.

    Visits without a journey or a stop id belong to no call.
    """
    return (visits.where(F.col("journey_ref").isNotNull() & F.col("stop_ref").isNotNull())
            .groupBy(*CALL).agg(*map(latest, columns)))


def departures(visits: DataFrame) -> DataFrame:
    """``latest_calls`` with names, times and ``departure_s``: the predicted departure, else the timetabled one."""
    calls = latest_calls(visits, ["stop_name", "destination", "aimed_departure_s", "expected_departure_s"])
    return calls.withColumn("departure_s", F.coalesce("expected_departure_s", "aimed_departure_s"))


def hour_text(seconds: Column) -> Column:
    """Start of the UTC hour that holds an epoch second, as text."""
    return epoch_utc_text(seconds - F.pmod(seconds, F.lit(HOUR_S)))


def departure_board(visits: DataFrame, as_of_s: int) -> DataFrame:
    """Every train still to leave each stop at ``as_of_s``, in order of departure.

    ``visits`` are those known by then. ``board_rank`` counts from 1 within a stop by departure,
    then journey. Each minute of a stop is ranked by itself and moved on by what leaves in the
    stop's earlier minutes, so a hub's trains never gather in one task.
    """
    due = materialize(departures(visits).where(F.col("departure_s") >= as_of_s)
                      .withColumn("minute", F.floor(F.col("departure_s") / 60)))
    earlier = Window.partitionBy("stop_ref").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (due.groupBy("stop_ref", "minute").agg(F.count("*").alias("n"))
               .select("stop_ref", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    in_minute = F.row_number().over(Window.partitionBy("stop_ref", "minute").orderBy("departure_s", "journey_ref"))
    return (due.withColumn("in_minute", in_minute).join(minutes, ["stop_ref", "minute"])
            .withColumn("board_rank", (F.col("earlier") + F.col("in_minute")).cast("int")).select(*BOARD_COLUMNS))


def station_wait_times(visits: DataFrame) -> DataFrame:
    """Mean wait for the next train per station name, headsign and UTC hour of departure.

    Departures of one second count once. A gap lasts from one departure to the next towards the
    same headsign and counts in the hour in which it ends. Columns: stop_name, destination,
    hour_start, gaps, mean_gap_s, and mean_wait_s: the sum of the squared gaps over twice their
    sum, which is the mean wait of passengers who arrive at a steady rate.

    Gaps within an hour are found hour by hour. Only each hour's first and last departure are
    compared with the hours around it, so a busy or nameless station is spread over its hours.
    """
    line = ["stop_name", "destination"]
    seconds = (departures(visits).where(F.col("departure_s").isNotNull())
               .withColumn("hour_s", F.col("departure_s") - F.pmod("departure_s", F.lit(HOUR_S)))
               .select(*line, "hour_s", "departure_s").distinct())
    gap = F.col("departure_s") - F.lag("departure_s").over(Window.partitionBy(*line, "hour_s").orderBy("departure_s"))
    hours = (seconds.withColumn("gap", gap).groupBy(*line, "hour_s")
             .agg(F.count("gap").alias("gaps"), F.coalesce(F.sum("gap"), F.lit(0)).alias("total"),
                  F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("squares"),
                  F.min("departure_s").alias("first"), F.max("departure_s").alias("last")))
    into = F.col("first") - F.lag("last").over(Window.partitionBy(*line).orderBy("hour_s"))
    whole = hours.withColumn("into", into).select(
        *line, epoch_utc_text(F.col("hour_s")).alias("hour_start"),
        (F.col("gaps") + F.when(F.col("into").isNull(), 0).otherwise(1)).cast("bigint").alias("gaps"),
        (F.col("total") + F.coalesce("into", F.lit(0))).alias("total"),
        (F.col("squares") + F.coalesce(F.col("into") * F.col("into"), F.lit(0))).alias("squares"))
    return whole.where("gaps > 0").select(*line, "hour_start", "gaps", (F.col("total") / F.col("gaps")).alias("mean_gap_s"),
                                          (F.col("squares") / (2 * F.col("total"))).alias("mean_wait_s"))


def line_punctuality(visits: DataFrame, late_s: int = 300) -> DataFrame:
    """Departures, mean delay and share of late trains per line and timetabled UTC hour.

    ``visits`` carry ``line_ref``. Calls without a timetabled departure are left out; those
    without a prediction count as departures only. A delay of ``late_s`` or more is late.
    """
    calls = latest_calls(visits, ["line_ref", "aimed_departure_s", "expected_departure_s"])
    delay = F.col("expected_departure_s") - F.col("aimed_departure_s")
    return (calls.where(F.col("aimed_departure_s").isNotNull())
            .groupBy("line_ref", hour_text(F.col("aimed_departure_s")).alias("hour_start"))
            .agg(F.count("*").alias("departures"), F.count(delay).alias("predicted"), F.avg(delay).alias("mean_delay_s"),
                 F.avg((delay >= late_s).cast("double")).alias("late_share")))
