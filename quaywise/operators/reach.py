"""How soon a passenger can get from one stop to every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.operators.calls import latest_calls
from quaywise.operators.joins import broadcast_if_small
from quaywise.operators.lineage import materialize


def earliest_arrivals(visits: DataFrame, from_stop: str, as_of_s: int, min_change_s: int = 120) -> DataFrame:
    """``stop_ref, arrival_s, travel_s``: the earliest arrival at every stop that can be reached.

    ``visits`` carry ``aimed_arrival_s``. The passenger stands at ``from_stop`` at ``as_of_s``, and at any
    other stop can board ``min_change_s`` after arriving. Calls take their latest known times; one without
    an arrival or a departure cannot be left or boarded at. ``from_stop`` always has a row.

    Each pass adds one ride: stops reached sooner than before tell where their trains can be boarded,
    and each boarded train where it can be left. Only one row per stop or train moves between
    the passes, and they end when no stop is reached sooner.
    """
    calls = latest_calls(visits, ["aimed_arrival_s", "expected_arrival_s", "aimed_departure_s", "expected_departure_s"])
    calls = calls.select("journey_ref", "stop_ref", F.coalesce("expected_arrival_s", "aimed_arrival_s").alias("arrives_s"),
                         F.coalesce("expected_departure_s", "aimed_departure_s").alias("departs_s"))
    calls = materialize(calls.where((F.col("arrives_s") > as_of_s) | (F.col("departs_s") >= as_of_s)))
    reached = calls.sparkSession.range(1).select(F.lit(from_stop).alias("stop_ref"), F.lit(as_of_s).cast("long").alias("arrival_s"),
                                                 F.lit(True).alias("sooner"))
    ready = F.when(F.col("stop_ref") == from_stop, F.col("arrival_s")).otherwise(F.col("arrival_s") + min_change_s)
    while not reached.where("sooner").isEmpty():
        changes = broadcast_if_small(reached.where("sooner").select("stop_ref", ready.alias("ready_s")), 200_000)
        boarded = (calls.join(changes, "stop_ref").where(F.col("departs_s") >= F.col("ready_s"))
                   .groupBy("journey_ref").agg(F.min("departs_s").alias("boarded_s")))
        found = (calls.join(boarded, "journey_ref").where(F.col("arrives_s") > F.col("boarded_s"))
                 .select("stop_ref", F.col("arrives_s").alias("arrival_s"), F.lit(None).cast("long").alias("before_s")))
        known = reached.select("stop_ref", "arrival_s", F.col("arrival_s").alias("before_s"))
        reached = materialize(
            known.unionByName(found).groupBy("stop_ref").agg(F.min("arrival_s").alias("arrival_s"), F.min("before_s").alias("before_s"))
            .select("stop_ref", "arrival_s", F.coalesce(F.col("arrival_s") < F.col("before_s"), F.lit(True)).alias("sooner")))
    return reached.select("stop_ref", "arrival_s", (F.col("arrival_s") - as_of_s).alias("travel_s"))
