"""Quantiles of delays from small summaries that can be merged over any period.

Every station and hour gets one sketch of its delays, a few kilobytes however many there are.
Sketches merge, so a day, a week or a season is answered from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch. Nearly all quantiles lie within 0.4% of the ranks; up to this many delays, all are exact.
SKETCH_SIZE = 800
QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
WHOLE_PERIOD = "all"


def summarise_delays(hourly: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``stop_name, window_start, delays, summary`` from hourly delays; those without a prediction do not count."""
    return (hourly.where(F.col("delay_s").isNotNull()).groupBy("stop_name", "window_start")
            .agg(F.count("*").alias("delays"), F.expr(f"kll_sketch_agg_bigint(delay_s, {int(size)})").alias("summary")))


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """``keys, delays, summary``: the summaries of each group merged into one."""
    return summaries.groupBy(*keys).agg(F.sum("delays").alias("delays"),
                                        F.expr("kll_merge_agg_bigint(summary)").alias("summary"))


def delay_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and high delays per station: for each hour, and for all hours together.

    Columns: stop_name, period (an hour's start, or ``all``), delays, p50_s, p90_s, p99_s.
    """
    periods = summaries.withColumnRenamed("window_start", "period").unionByName(
        merge_summaries(summaries, "stop_name").withColumn("period", F.lit(WHOLE_PERIOD)))
    shares = ", ".join(f"{q}D" for q in QUANTILES.values())
    found = periods.withColumn("q", F.expr(f"kll_sketch_get_quantile_bigint(summary, array({shares}))"))
    return found.select("stop_name", "period", "delays", *(F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)))
