"""Incidents per line, and changes of train that delays broke.

Both start from the latest known state of each call. Lines and stops may be busy: seconds of a
line are compared hour by hour, and trains at a stop meet only within a few minutes of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywise.operators.calls import HOUR_S, latest_calls
from quaywise.operators.lineage import materialize


def runs_of_seconds(seconds: DataFrame, quiet_s: int) -> DataFrame:
    """``line, at, started_s`` from different ``line, at``: each second with the first one of its run.

    A run goes on as long as each second is at most ``quiet_s`` after the one before. Gaps are
    found within each hour of a line; one row per hour then tells what the hour before hands on.
    """
    hourly = seconds.withColumn("hour", F.floor(F.col("at") / HOUR_S))
    in_hour = Window.partitionBy("line", "hour").orderBy("at")
    starts = hourly.withColumn("start", F.when(F.col("at") - F.lag("at").over(in_hour) > quiet_s, F.col("at")))
    hours = starts.groupBy("line", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("start").alias("newest"))
    by_hour = Window.partitionBy("line").orderBy("hour")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(by_hour) > quiet_s, F.lit(True))
    hours = hours.withColumn("own", F.when(fresh, F.col("first")))
    handed_on = F.max(F.coalesce("newest", "own")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("line", "hour", F.coalesce("own", handed_on).alias("entry"))
    return (starts.withColumn("start", F.max("start").over(in_hour)).join(hours, ["line", "hour"])
            .select("line", "at", F.coalesce("start", "entry").alias("started_s")))


def disruption_incidents(visits: DataFrame, late_s: int = 300, quiet_s: int = 900) -> DataFrame:
    """Runs of late calls per line: when each began and ended, and how much it hit.

    ``visits`` carry ``line_ref``; calls without a line share a group. A call is late if it is
    predicted to leave ``late_s`` or more after its timetable. Late calls of a line, in order of
    the timetable, belong together as long as each is at most ``quiet_s`` after the one before.
    """
    delay = F.col("expected_departure_s") - F.col("aimed_departure_s")
    late = materialize(latest_calls(visits, ["line_ref", "aimed_departure_s", "expected_departure_s"])
                       .where(delay >= late_s)
                       .select(F.struct("line_ref").alias("line"), "journey_ref", "stop_ref",
                               F.col("aimed_departure_s").alias("at"), delay.alias("delay_s")))
    runs = runs_of_seconds(late.select("line", "at").distinct(), quiet_s)
    return (late.join(runs, ["line", "at"]).groupBy("line", "started_s")
            .agg(F.max("at").alias("ended_s"), F.count("*").alias("late_calls"), F.count_distinct("journey_ref").alias("trains"),
                 F.count_distinct("stop_ref").alias("stops"), F.max("delay_s").alias("worst_delay_s"))
            .select("line.line_ref", "started_s", "ended_s", "late_calls", "trains", "stops", "worst_delay_s"))


def missed_connections(visits: DataFrame, min_change_s: int = 120, max_wait_s: int = 900) -> DataFrame:
    """Planned changes of train per stop and pair of headsigns, and how many were missed.

    ``visits`` carry ``aimed_arrival_s``. A change is planned where one train is timetabled to
    leave ``min_change_s`` to ``max_wait_s`` after another's arrival, towards another headsign. It
    is missed if less than ``min_change_s`` is left by what is known last of both.

    Calls with the same times are counted first. Arrivals then meet departures in slots of
    ``max_wait_s``, so a hub is spread over its slots, and what is summed up is counts, not pairs.
    """
    calls = materialize(latest_calls(visits, ["destination", "aimed_arrival_s", "expected_arrival_s", "aimed_departure_s",
                                              "expected_departure_s"]).where(F.col("destination").isNotNull()))

    def times(event: str, destination: str) -> DataFrame:
        aimed = F.col(f"aimed_{event}_s")
        return (calls.where(aimed.isNotNull())
                .groupBy("stop_ref", F.col("destination").alias(destination), aimed.alias(f"aimed_{event}"),
                         F.coalesce(f"expected_{event}_s", aimed).alias(event)).agg(F.count("*").alias(f"{event}s")))

    def slot(second: Column) -> Column:
        return F.floor(second / max_wait_s)

    first, last = F.col("aimed_arrival") + min_change_s, F.col("aimed_arrival") + max_wait_s
    arrivals = times("arrival", "from_destination").withColumn("slot", F.explode(F.sequence(slot(first), slot(last))))
    departures = times("departure", "to_destination").withColumn("slot", slot(F.col("aimed_departure")))
    n = F.col("arrivals") * F.col("departures")
    return (arrivals.join(departures, ["stop_ref", "slot"])
            .where((F.col("from_destination") != F.col("to_destination")) & F.col("aimed_departure").between(first, last))
            .groupBy("stop_ref", "from_destination", "to_destination")
            .agg(F.sum(n).alias("connections"),
                 F.sum(F.when(F.col("departure") - F.col("arrival") < min_change_s, n).otherwise(0)).alias("missed")))
