"""How a journey's delay changes from stop to stop.

Per journey and stop id, under the first of the stop's names: the timetabled departure (earliest aimed departure
seen) and the worst departure delay seen. Stops of a journey are put in
timetable order and each is paired with the next one, giving the delay gained
or recovered on every leg.

Pairing a row with its successor is usually ``lag``/``lead`` over a window
partitioned by journey, which puts a whole journey in one task. Here every stop
gets a global sequence number in (journey, aimed departure, stop id) order, with
the distributed row numbering, and a stop is joined to the row numbered one
higher of the same journey. The join keys are unique, so no journey, however
long, lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.operators.ranking import global_row_number

LEG_COLUMNS = ["journey_ref", "from_stop", "to_stop", "from_aimed_departure_s", "to_aimed_departure_s",
               "from_delay_s", "to_delay_s", "delay_change_s"]


def delay_along_journey(visits: DataFrame) -> DataFrame:
    """One row per consecutive pair of timetabled stops of each journey, with the delay change.

    Visits without a journey or without an aimed departure (a journey's last
    stop) are not placed in the sequence. ``delay_change_s`` is the next stop's
    worst delay minus this stop's, NULL when either is unknown.
    """
    stops = (visits.where(F.col("journey_ref").isNotNull() & F.col("aimed_departure_s").isNotNull())
             .groupBy("journey_ref", "stop_ref")
             .agg(F.min("stop_name").alias("stop_name"), F.min("aimed_departure_s").alias("aimed_departure_s"), F.max("delay_s").alias("delay_s")))
    seq = global_row_number(stops, [F.col("journey_ref").asc(), F.col("aimed_departure_s").asc(),
                                    F.col("stop_ref").asc_nulls_last()], "_seq")
    here = seq.select("journey_ref", "_seq", F.col("stop_name").alias("from_stop"),
                      F.col("aimed_departure_s").alias("from_aimed_departure_s"),
                      F.col("delay_s").alias("from_delay_s"))
    after = seq.select("journey_ref", (F.col("_seq") - 1).alias("_seq"), F.col("stop_name").alias("to_stop"),
                       F.col("aimed_departure_s").alias("to_aimed_departure_s"),
                       F.col("delay_s").alias("to_delay_s"))
    legs = here.join(after, ["journey_ref", "_seq"], "inner")
    return legs.withColumn("delay_change_s", F.col("to_delay_s") - F.col("from_delay_s")).select(*LEG_COLUMNS)
