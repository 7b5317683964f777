"""What passengers can expect: how soon they get anywhere, and how late their train will be."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from quaywise.operators import forecasts, reach
from quaywise.operators.flatten import flatten_visits
from quaywise.operators.lineage import materialize
from quaywise.plans import feed
from quaywise.plans.boards import DETAILED_VISITS_CTE, latest_calls_sql
from quaywise.session import new_job_dir

DEFAULT_FROM_STOP = "NTX:Quay:100001:"
DEFAULT_SPLIT_S = 1773046800  # 2026-03-09 09:00:00 UTC


def earliest_arrivals(spark: SparkSession, tables_dir: str, from_stop: str = DEFAULT_FROM_STOP,
                      as_of_s: int = feed.DEFAULT_AS_OF_S, min_change_s: int = 120) -> DataFrame:
    """Earliest arrival at every stop for a passenger at ``from_stop``, with delays and changes of train."""
    return reach.earliest_arrivals(flatten_visits(feed.messages(spark, tables_dir), details=True), from_stop, as_of_s, min_change_s)


def delay_forecast_job(spark: SparkSession, tables_dir: str, split_s: int = DEFAULT_SPLIT_S, lead_s: int = 1800,
                       model_path: str | None = None) -> DataFrame:
    """Train a delay model on what was known at ``split_s``, save it, and forecast later trains with it.

    Each forecast is made ``lead_s`` before the timetabled departure from what was known then. The model
    is saved in ``model_path``, by default a new folder.
    """
    path = model_path or f"{new_job_dir(spark, 'delay_forecast')}/model"
    visits = materialize(feed.visits(spark, tables_dir).select(
        "journey_ref", "stop_ref", "ingest_ts", "aimed_departure_s", "expected_departure_s"))
    forecasts.train_forecast(visits, split_s, lead_s).save(path)
    return forecasts.forecast_delays(visits, LinearRegressionModel.load(path), split_s, lead_s)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

# Every arrival that any number of rides can make, of which the earliest counts.
EARLIEST_ARRIVALS_SQL = DETAILED_VISITS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
calls AS (
  SELECT journey_ref, stop_ref, coalesce(expected_arrival_s, aimed_arrival_s) AS a, coalesce(expected_departure_s, aimed_departure_s) AS d
  FROM ({latest_calls_sql(['aimed_arrival_s', 'expected_arrival_s', 'aimed_departure_s', 'expected_departure_s'])})
),
rides AS (
  SELECT b.stop_ref AS from_stop, b.d, l.stop_ref, l.a
  FROM calls b JOIN calls l ON b.journey_ref = l.journey_ref AND b.stop_ref <> l.stop_ref AND l.a > b.d
),
reached AS (
  SELECT '{DEFAULT_FROM_STOP}' AS stop_ref, {feed.DEFAULT_AS_OF_S} AS s
  UNION
  SELECT rides.stop_ref, rides.a FROM reached JOIN rides ON rides.from_stop = reached.stop_ref
   AND rides.d >= reached.s + CASE WHEN reached.stop_ref = '{DEFAULT_FROM_STOP}' THEN 0 ELSE 120 END
)
SELECT stop_ref, min(s) AS arrival_s, min(s) - {feed.DEFAULT_AS_OF_S} AS travel_s FROM reached GROUP BY stop_ref"""
