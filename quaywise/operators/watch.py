"""Restricting any feed to the stops on the watch list.

The watch list decides what is analysed. It is applied as a left-semi join, so a
stop listed twice never duplicates visits and NULL stop ids never match. The list
is broadcast only after its distinct size is counted and found under a bound;
beyond it the join stays a shuffled semi-join (AQE still splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.operators.joins import broadcast_if_small

# Largest watch list (distinct stop ids) shipped to every task.
MAX_BROADCAST_STOPS = 200_000


def restrict_to_stops(visits: DataFrame, watch_list: DataFrame,
                      max_broadcast_stops: int = MAX_BROADCAST_STOPS) -> DataFrame:
    """Keep rows of ``visits`` whose ``stop_ref`` equals a listed ``stop_ref`` exactly."""
    stops = watch_list.select("stop_ref").where(F.col("stop_ref").isNotNull()).distinct()
    stops = broadcast_if_small(stops, max_broadcast_stops)
    return visits.join(stops, "stop_ref", "left_semi").select(*visits.columns)
