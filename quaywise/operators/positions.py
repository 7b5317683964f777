"""Passage times and where each train is now.

A train's position is inferred from predicted times alone: at instant ``t`` it
has left the stop(s) with the greatest predicted departure before ``t`` and
will reach the stop(s) with the smallest predicted arrival after ``t`` (both
strict, so a train standing at a stop is on the leg around it). Ties are kept
and multiply in the leg join, which is why this is not ``max_by``/``row_number``.

Each as-of lookup is a per-journey partial aggregate (``max``/``min``, folded
map-side) followed by a semi-join back on (journey, instant, time). Joining on
the time value as well as the journey keeps the join keys nearly unique, so a
journey with very many rows never lands in one task, unlike a window
partitioned by journey.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.functions.times import leg_progress
from quaywise.sources.schema import PASSAGE_COLUMNS, PASSAGE_KEYS, POSITION_COLUMNS

DEP = "expected_departure_s"
ARR = "expected_arrival_s"


def passage_times(visits: DataFrame) -> DataFrame:
    """Greatest predicted departure and arrival per (journey, stop name, headsign).

    Each maximum is taken independently over non-NULL values, so they may come
    from different messages; greatest, not latest. The stop id is not a key.
    """
    return (visits.groupBy(*PASSAGE_KEYS)
            .agg(F.max(DEP).alias(DEP), F.max(ARR).alias(ARR))
            .select(*PASSAGE_COLUMNS))


def prediction_spread(visits: DataFrame) -> DataFrame:
    """How much the predicted departure moved per (journey, stop name, headsign).

    Columns: journey_ref, stop_name, destination, observations (visits seen),
    predictions (distinct predicted departures), earliest_departure_s,
    latest_departure_s, spread_s (latest minus earliest). ``passage_times`` keeps
    only the greatest prediction; this shows how far the others were from it.
    The distinct count is planned as two aggregations whose first shuffle is
    keyed by the prediction value as well, so a hot key is spread out.
    """
    return (visits.groupBy(*PASSAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.countDistinct(DEP).alias("predictions"),
                 F.min(DEP).alias("earliest_departure_s"),
                 F.max(DEP).alias("latest_departure_s"))
            .withColumn("spread_s", F.col("latest_departure_s") - F.col("earliest_departure_s")))


def last_departure(passages: DataFrame, as_of_s: int) -> DataFrame:
    """Greatest predicted departure strictly before ``as_of_s`` per journey (NULL journey included)."""
    return (passages.where(F.col(DEP) < F.lit(as_of_s))
            .groupBy("journey_ref").agg(F.max(DEP).alias(DEP)))


def first_arrival(passages: DataFrame, as_of_s: int) -> DataFrame:
    """Smallest predicted arrival strictly after ``as_of_s`` per journey (NULL journey included)."""
    return (passages.where(F.col(ARR) > F.lit(as_of_s))
            .groupBy("journey_ref").agg(F.min(ARR).alias(ARR)))


def _at_instants(passages: DataFrame, instants: Sequence[int], keep) -> DataFrame:
    """Pair each passage row with the instants ``t`` for which ``keep(t)`` holds.

    One instant is a literal column; several are a filtered literal array that is
    exploded, so a row only meets the instants it can serve.
    """
    rows = passages.where(F.col("journey_ref").isNotNull())
    if len(instants) == 1:
        t = F.lit(int(instants[0])).cast("bigint")
        return rows.where(keep(t)).withColumn("as_of_s", t)
    grid = F.array(*[F.lit(int(t)).cast("bigint") for t in instants])
    return rows.withColumn("as_of_s", F.explode(F.filter(grid, keep)))


def previous_stops(passages: DataFrame, instants: Sequence[int]) -> DataFrame:
    """Backward as-of lookup: the stop(s) each journey left last before each instant.

    Columns: journey_ref, stop_name, destination, expected_departure_s, as_of_s.
    Rows with a NULL journey never match.
    """
    cands = _at_instants(passages, instants, lambda t: F.col(DEP) < t)
    best = cands.groupBy("journey_ref", "as_of_s").agg(F.max(DEP).alias(DEP))
    return (cands.join(best, ["journey_ref", "as_of_s", DEP], "left_semi")
            .select("journey_ref", "stop_name", "destination", DEP, "as_of_s"))


def next_stops(passages: DataFrame, instants: Sequence[int]) -> DataFrame:
    """Forward as-of lookup by predicted arrival: the stop(s) each journey reaches next.

    Columns: journey_ref, stop_name, destination, expected_arrival_s, as_of_s.
    """
    cands = _at_instants(passages, instants, lambda t: F.col(ARR) > t)
    best = cands.groupBy("journey_ref", "as_of_s").agg(F.min(ARR).alias(ARR))
    return (cands.join(best, ["journey_ref", "as_of_s", ARR], "left_semi")
            .select("journey_ref", "stop_name", "destination", ARR, "as_of_s"))


def current_legs(previous: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Join the previous and next stops of each journey and instant into legs with progress.

    Columns: journey_ref, from_stop, destination (the previous stop's headsign),
    expected_departure_s, as_of_s, to_stop, next_destination,
    expected_arrival_s, progress_pct (strictly between 0 and 100).
    """
    prev = previous.select("journey_ref", "as_of_s", F.col("stop_name").alias("from_stop"),
                           "destination", DEP)
    nxt = upcoming.select("journey_ref", "as_of_s", F.col("stop_name").alias("to_stop"),
                          F.col("destination").alias("next_destination"), ARR)
    legs = prev.join(nxt, ["journey_ref", "as_of_s"], "inner")
    return legs.withColumn("progress_pct", leg_progress("as_of_s", DEP, ARR)).select(*POSITION_COLUMNS)


def positions_at(passages: DataFrame, instants: Sequence[int]) -> DataFrame:
    """Every running journey's current leg at each of ``instants`` (epoch seconds)."""
    return current_legs(previous_stops(passages, instants), next_stops(passages, instants))


def quarter_hours(start_s: int, end_s: int, step_s: int = 900) -> list[int]:
    """Instants from ``start_s`` to ``end_s`` inclusive, ``step_s`` apart."""
    return list(range(int(start_s), int(end_s) + 1, int(step_s)))
