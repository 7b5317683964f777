"""What passengers were told: each call's predicted departure from sweep to sweep.

A *call* is one journey at one stop id. A *sweep* is a whole second of ingest time in which
the call was seen, and the call's prediction in it is the greatest departure predicted in that
second, so labels and repeated records within it change nothing. Everything here starts from
``sweep_predictions``, which folds the visits map-side to one narrow row per call and sweep.

Windows run over one call at a time. A call lives for the few hours in which its train is
announced, and has at most one row for each second of them, however large the feed, so a busy
stop is spread over its calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CALL = ["journey_ref", "stop_ref"]
PREDICTION = "expected_departure_s"
HISTORY_COLUMNS = [*CALL, "valid_from_s", "valid_to_s", PREDICTION, "sweeps"]


def by_call() -> WindowSpec:
    return Window.partitionBy(*CALL)


def in_order() -> WindowSpec:
    return by_call().orderBy("sweep_s")


def call_sweeps(visits: DataFrame) -> DataFrame:
    """``journey_ref, stop_ref, sweep_s, expected_departure_s``: every sweep that saw a call.

    The prediction is NULL in sweeps without one. Visits without a journey or a stop id belong to no call.
    """
    return (visits.where(F.col("journey_ref").isNotNull() & F.col("stop_ref").isNotNull())
            .groupBy(*CALL, F.unix_seconds("ingest_ts").alias("sweep_s"))
            .agg(F.max(PREDICTION).alias(PREDICTION)))


def sweep_predictions(visits: DataFrame) -> DataFrame:
    """``call_sweeps`` with a prediction only; visits without one are dropped before the shuffle."""
    return call_sweeps(visits.where(F.col(PREDICTION).isNotNull()))


def prediction_history(sweeps: DataFrame) -> DataFrame:
    """One row per revision: neighbouring sweeps of a call that carry the same prediction.

    Columns: journey_ref, stop_ref, valid_from_s (first sweep), valid_to_s (first sweep of the
    next revision, NULL for the last), expected_departure_s, sweeps (their number). A prediction
    that returns after another one is a revision of its own.
    """
    numbered = sweeps.select(*CALL, "sweep_s", PREDICTION,
                             F.row_number().over(in_order()).alias("n"), F.count("*").over(by_call()).alias("all"),
                             F.lag(PREDICTION).over(in_order()).alias("before"))
    first = numbered.where(~F.col("before").eqNullSafe(F.col(PREDICTION)))
    following = F.lead("n").over(in_order())
    return first.select(*CALL, F.col("sweep_s").alias("valid_from_s"),
                        F.lead("sweep_s").over(in_order()).alias("valid_to_s"), PREDICTION,
                        (F.coalesce(following, F.col("all") + 1) - F.col("n")).cast("bigint").alias("sweeps"))


def stale_predictions(sweeps: DataFrame, n: int = 3) -> DataFrame:
    """Calls whose last ``n`` or more sweeps before departure all carried one prediction.

    Only sweeps earlier than the departure that they predict count. ``sweeps`` is the length
    of the unbroken run that ends with the last of them, ``unrevised_since_s`` its first sweep.
    """
    last = prediction_history(sweeps.where(F.col("sweep_s") < F.col(PREDICTION))).where(F.col("valid_to_s").isNull())
    return last.where(F.col("sweeps") >= n).select(
        *CALL, PREDICTION, F.col("valid_from_s").alias("unrevised_since_s"), "sweeps")


def prediction_accuracy(sweeps: DataFrame) -> DataFrame:
    """Error of the predicted departures by whole minutes ahead of the departure.

    Takes all of ``call_sweeps``. A call's last prediction stands in for its actual departure,
    and the call counts once it was seen at or after that second. Columns: lead_min,
    predictions, mean_error_s (negative when trains left later than predicted), mean_abs_error_s.
    """
    predicted = F.when(F.col(PREDICTION).isNotNull(), F.struct("sweep_s", PREDICTION))
    known = sweeps.select("sweep_s", PREDICTION, F.max(predicted).over(by_call()).alias("last"),
                          F.max("sweep_s").over(by_call()).alias("seen_s"))
    outcome = F.col("last")[PREDICTION]
    rated = known.where(F.col(PREDICTION).isNotNull() & (F.col("seen_s") >= outcome) & (F.col("sweep_s") < outcome)
                        & (F.col("sweep_s") < F.col("last")["sweep_s"]))
    error = F.col(PREDICTION) - outcome
    return (rated.groupBy(F.floor((outcome - F.col("sweep_s")) / 60).cast("bigint").alias("lead_min"))
            .agg(F.count("*").alias("predictions"), F.avg(error).alias("mean_error_s"),
                 F.avg(F.abs(error)).alias("mean_abs_error_s")))


def match_predictions(ours: DataFrame, theirs: DataFrame, within_s: int = 120) -> DataFrame:
    """Each sweep of ``ours`` with the other poller's prediction for the same call nearest to it in time.

    Both sides are ``sweep_predictions``. Adds ``matched_departure_s``: of the sweeps of ``theirs``
    at most ``within_s`` seconds before or after, the nearest one's, the earlier of two equally
    near, or NULL. Both sides are laid in one order and looked up through window frames of
    ``within_s``, so no pairs are built.
    """
    both = (ours.select(*CALL, "sweep_s", F.col(PREDICTION).alias("ours"), F.lit(None).cast("struct<at:bigint,s:bigint>").alias("theirs"))
            .unionByName(theirs.select(*CALL, "sweep_s", F.lit(None).cast("bigint").alias("ours"),
                                       F.struct(F.col("sweep_s").alias("at"), F.col(PREDICTION).alias("s")).alias("theirs"))))
    before = F.last("theirs", ignorenulls=True).over(in_order().rangeBetween(-within_s, 0))
    after = F.first("theirs", ignorenulls=True).over(in_order().rangeBetween(0, within_s))
    looked = both.select("*", before.alias("before"), after.alias("after")).where(F.col("ours").isNotNull())
    nearer_after = (F.col("after.at") - F.col("sweep_s")) < (F.col("sweep_s") - F.col("before.at"))
    return looked.select(*CALL, "sweep_s", F.col("ours").alias(PREDICTION),
                         F.when(F.col("before").isNull() | nearer_after, F.col("after.s")).otherwise(F.col("before.s"))
                         .alias("matched_departure_s"))


def poll_feed_match(ours: DataFrame, theirs: DataFrame, within_s: int = 120) -> DataFrame:
    """How often the other poller confirms a prediction, and how far they differ, per stop id.

    Columns: stop_ref, predictions, matched, mean_diff_s (ours minus theirs), mean_abs_diff_s;
    the means are NULL where nothing matched.
    """
    diff = F.col(PREDICTION) - F.col("matched_departure_s")
    return (match_predictions(ours, theirs, within_s).groupBy("stop_ref")
            .agg(F.count("*").alias("predictions"), F.count("matched_departure_s").alias("matched"),
                 F.avg(diff).alias("mean_diff_s"), F.avg(F.abs(diff)).alias("mean_abs_diff_s")))
