"""Reports on what passengers were told: the history, the accuracy and the age of predicted departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywise.operators import predictions
from quaywise.operators.flatten import flatten_visits
from quaywise.plans import feed
from quaywise.plans.publish import publish_table
from quaywise.session import new_table_name
from quaywise.sources import tables
from quaywise.sources.feed import decode_messages
from quaywise.sources.schema import HISTORY

HISTORY_COMMENT = "Predicted departures per journey and stop: one row per revision"


def prediction_history_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store one row per revision of each train's predicted departure at each stop.

    The table is created if absent and replaced as a whole, so a rerun on the same records
    leaves the same table.
    """
    history = predictions.prediction_history(predictions.sweep_predictions(feed.visits(spark, tables_dir)))
    return publish_table(spark, history, table or new_table_name("prediction_history"), HISTORY, HISTORY_COMMENT,
                         layout="parquet")


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the predicted departures by minutes ahead of the departure."""
    return predictions.prediction_accuracy(predictions.call_sweeps(feed.visits(spark, tables_dir)))


def stale_predictions(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Calls whose predicted departure was not revised in the last ``n`` sweeps before departure."""
    return predictions.stale_predictions(predictions.sweep_predictions(feed.visits(spark, tables_dir)), n)


def poll_feed_match(spark: SparkSession, tables_dir: str, within_s: int = 120) -> DataFrame:
    """How often the feed confirms the standby poller's predictions, and how far they differ, per stop."""
    relay = flatten_visits(decode_messages(tables.relay_records(spark, tables_dir)))
    return predictions.poll_feed_match(predictions.sweep_predictions(relay),
                                       predictions.sweep_predictions(feed.visits(spark, tables_dir)), within_s)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

SWEEPS_SQL = """
SELECT journey_ref, stop_ref, CAST(floor(epoch(ingest_ts)) AS BIGINT) AS sweep_s, max(expected_departure_s) AS p
FROM visits WHERE journey_ref IS NOT NULL AND stop_ref IS NOT NULL GROUP BY ALL"""

# Runs of equal predictions: in a run, the sweep's place among all and among those of its prediction move together.
RUNS_SQL = """
SELECT journey_ref, stop_ref, p, min(sweep_s) AS first_s, count(*) AS sweeps FROM (
  SELECT *, row_number() OVER (PARTITION BY journey_ref, stop_ref ORDER BY sweep_s)
            - row_number() OVER (PARTITION BY journey_ref, stop_ref, p ORDER BY sweep_s) AS run
  FROM {sweeps}) GROUP BY journey_ref, stop_ref, p, run"""

PREDICTION_HISTORY_SQL = feed.FEED_VISITS_CTE + f""", sweeps AS ({SWEEPS_SQL}),
told AS (SELECT * FROM sweeps WHERE p IS NOT NULL), runs AS ({RUNS_SQL.format(sweeps='told')})
SELECT journey_ref, stop_ref, first_s AS valid_from_s,
       lead(first_s) OVER (PARTITION BY journey_ref, stop_ref ORDER BY first_s) AS valid_to_s,
       p AS expected_departure_s, sweeps
FROM runs"""

STALE_PREDICTIONS_SQL = feed.FEED_VISITS_CTE + f""", sweeps AS ({SWEEPS_SQL}),
early AS (SELECT * FROM sweeps WHERE sweep_s < p), runs AS ({RUNS_SQL.format(sweeps='early')})
SELECT journey_ref, stop_ref, p AS expected_departure_s, first_s AS unrevised_since_s, sweeps FROM runs
QUALIFY first_s = max(first_s) OVER (PARTITION BY journey_ref, stop_ref) AND sweeps >= 3"""

PREDICTION_ACCURACY_SQL = feed.FEED_VISITS_CTE + f""", sweeps AS ({SWEEPS_SQL}),
outcomes AS (
  SELECT journey_ref, stop_ref, arg_max(p, sweep_s) FILTER (p IS NOT NULL) AS outcome,
         max(sweep_s) FILTER (p IS NOT NULL) AS last_s
  FROM sweeps GROUP BY ALL HAVING max(sweep_s) >= outcome
)
SELECT CAST(floor((outcome - sweep_s) / 60) AS BIGINT) AS lead_min, count(*) AS predictions,
       avg(p - outcome) AS mean_error_s, avg(abs(p - outcome)) AS mean_abs_error_s
FROM sweeps JOIN outcomes USING (journey_ref, stop_ref)
WHERE p IS NOT NULL AND sweep_s < outcome AND sweep_s < last_s GROUP BY 1"""

POLL_FEED_MATCH_SQL = f"""
WITH ours AS (SELECT * FROM ({feed.FEED_VISITS_CTE.replace('feed_records', 'relay_records')} {SWEEPS_SQL}) WHERE p IS NOT NULL),
theirs AS (SELECT * FROM ({feed.FEED_VISITS_CTE} {SWEEPS_SQL}) WHERE p IS NOT NULL),
near AS (
  SELECT o.stop_ref, o.p, t.p AS q
  FROM ours o LEFT JOIN theirs t
    ON o.journey_ref = t.journey_ref AND o.stop_ref = t.stop_ref AND abs(o.sweep_s - t.sweep_s) <= 120
  QUALIFY row_number() OVER (PARTITION BY o.journey_ref, o.stop_ref, o.sweep_s
                             ORDER BY abs(o.sweep_s - t.sweep_s), t.sweep_s) = 1
)
SELECT stop_ref, count(*) AS predictions, count(q) AS matched, avg(p - q) AS mean_diff_s, avg(abs(p - q)) AS mean_abs_diff_s
FROM near GROUP BY stop_ref"""
