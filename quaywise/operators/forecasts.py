"""Forecasts of a train's delay from what was known some time before it leaves."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.operators.calls import CALL, HOUR_S, latest_calls
from quaywise.operators.lineage import materialize

SIGNALS = ["train_delay_s", "train_seen", "stop_delay_s", "stop_seen"]


def latest_at(moments: DataFrame, facts: DataFrame) -> DataFrame:
    """``key, at_s`` of each moment with the ``value`` of the key's latest fact up to then, NULL if there is none.

    ``facts`` are ``key, at_s, value`` with one row per key and second. Both are ordered hour by hour, and
    each hour hands its last value on, so that a busy key is spread over its hours.
    """
    asked = moments.select("key", "at_s", F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked")).distinct()
    both = (facts.select("key", "at_s", "value", F.lit(False).alias("asked")).unionByName(asked)
            .withColumn("hour", F.floor(F.col("at_s") / HOUR_S)))
    in_hour = Window.partitionBy("key", "hour").orderBy("at_s").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (both.groupBy("key", "hour").agg(F.max(F.when(~F.col("asked"), F.struct("at_s", "value")))["value"].alias("last"))
             .select("key", "hour", F.last("last", ignorenulls=True).over(before).alias("handed_on")))
    return (both.withColumn("value", F.last("value", ignorenulls=True).over(in_hour)).where("asked")
            .join(hours, ["key", "hour"]).select("key", "at_s", F.coalesce("value", "handed_on").alias("value")))


def with_signals(calls: DataFrame, visits: DataFrame, lead_s: int) -> DataFrame:
    """Calls with ``SIGNALS``: the mean delay last reported of the train, and of any train at the stop.

    Only visits up to ``lead_s`` before the timetabled departure tell. A signal that nothing tells is 0, and so is
    its ``_seen``.
    """
    delay = F.col("expected_departure_s") - F.col("aimed_departure_s")
    calls = calls.withColumn("at_s", F.col("aimed_departure_s") - lead_s)
    for name, key in (("train", "journey_ref"), ("stop", "stop_ref")):
        facts = (visits.where(delay.isNotNull() & F.col(key).isNotNull())
                 .groupBy(F.col(key).alias("key"), F.ceil(F.col("ingest_ts").cast("double")).alias("at_s"))
                 .agg(F.avg(delay).alias("value")))
        known = latest_at(calls.select(F.col(key).alias("key"), "at_s"), facts.where(F.col("at_s").isNotNull()))
        known = known.select(F.col("key").alias(key), "at_s", F.coalesce("value", F.lit(0.0)).alias(f"{name}_delay_s"),
                             F.col("value").isNotNull().cast("double").alias(f"{name}_seen"))
        calls = calls.join(known, [key, "at_s"])
    return calls


def delayed_calls(visits: DataFrame) -> DataFrame:
    """``journey_ref, stop_ref, aimed_departure_s, actual_delay_s`` of calls with both times, as known last."""
    calls = latest_calls(visits, ["aimed_departure_s", "expected_departure_s"])
    return (calls.withColumn("actual_delay_s", F.col("expected_departure_s") - F.col("aimed_departure_s"))
            .where(F.col("actual_delay_s").isNotNull()).select(*CALL, "aimed_departure_s", "actual_delay_s"))


def _vectors(calls: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(calls)


def train_forecast(visits: DataFrame, split_s: int, lead_s: int) -> LinearRegressionModel:
    """A model of the delay, learned from the trains that had left by ``split_s`` and visits before it.

    Its loss grows linearly for large errors, so that a few very late trains do not raise every
    forecast. One punctual train of which nothing was known is added, so there is always something to learn.
    """
    past = visits.where(F.col("ingest_ts") < F.timestamp_seconds(F.lit(split_s)))
    left = with_signals(delayed_calls(past).where(F.col("aimed_departure_s") < split_s), past, lead_s)
    label = F.col("actual_delay_s").cast("double").alias("label")
    punctual = visits.sparkSession.range(1).select(*(F.lit(0.0).alias(s) for s in SIGNALS), F.lit(0.0).alias("label"))
    examples = materialize(left.select(*SIGNALS, label).unionByName(punctual))
    learner = LinearRegression(featuresCol="signals", predictionCol="forecast_delay_s", loss="huber", regParam=0.01)
    return learner.fit(_vectors(examples))


def forecast_delays(visits: DataFrame, model: LinearRegressionModel, split_s: int, lead_s: int) -> DataFrame:
    """Actual and forecast delay of each call timetabled ``lead_s`` or more after ``split_s``."""
    due = delayed_calls(visits).where(F.col("aimed_departure_s") >= split_s + lead_s)
    return (model.transform(_vectors(with_signals(due, visits, lead_s)))
            .select(*CALL, "aimed_departure_s", "actual_delay_s", "forecast_delay_s"))
