"""Hourly worst departure delays and their changelog.

``hourly_max_delay`` groups visits by the tumbling UTC hour of their ingest time
plus journey, stop id, stop name and headsign and keeps the greatest delay. In
batch the hour is an epoch-second bucket; the streaming job groups by
``window()`` instead (``hourly_max_delay_windowed``), whose end is what the
watermark compares against, and both give the same bounds. ``max`` is
associative, commutative and idempotent, so Spark folds repeated polls in the
map-side partial aggregate before the shuffle and repeated or reordered input
cannot change the answer; a hot stop (the hub) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.functions.times import epoch_utc_text, utc_text
from quaywise.sources.schema import HOURLY_COLUMNS, HOURLY_KEYS

HOUR = "60 minutes"
HOUR_S = 3600


def hour_window(ts: str = "ingest_ts", duration: str = HOUR):
    """Tumbling, half-open ``[start, start + duration)`` window on the ingest time."""
    return F.window(ts, duration)


def format_window_bounds(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace the window struct by ``window_start`` / ``window_end`` UTC text columns."""
    rest = [c for c in df.columns if c != window]
    return df.select(utc_text(F.col(window)["start"]).alias("window_start"),
                     utc_text(F.col(window)["end"]).alias("window_end"), *rest)


def hourly_max_delay_windowed(visits: DataFrame, duration: str = HOUR) -> DataFrame:
    """Grouped worst delay keeping the window struct (what a streaming query aggregates)."""
    return (visits.groupBy(hour_window("ingest_ts", duration).alias("window"), *HOURLY_KEYS)
            .agg(F.max("delay_s").alias("delay_s")))


def hourly_max_delay(visits: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Worst delay per ingest hour, journey, stop id, stop name and headsign.

    Columns: window_start, window_end, journey_ref, stop_ref, stop_name,
    destination, delay_s. Groups whose visits carry no prediction keep a NULL
    delay; negative delays (early departures) are kept; NULL keys form groups,
    a NULL ingest time included (its bounds are NULL). The hour is a plain
    epoch-second bucket, which gives the same bounds as the streaming
    ``window()`` for every non-NULL time.
    """
    secs = F.unix_seconds(F.col("ingest_ts"))
    start = secs - F.pmod(secs, F.lit(size_s))
    grouped = (visits.groupBy(start.alias("_start"), *HOURLY_KEYS)
               .agg(F.max("delay_s").alias("delay_s")))
    return grouped.select(epoch_utc_text(F.col("_start")).alias("window_start"),
                          epoch_utc_text(F.col("_start") + F.lit(size_s)).alias("window_end"),
                          *HOURLY_KEYS, "delay_s")


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Collapse an update-mode changelog to one row per key with its greatest delay.

    A key is (window_start, window_end, journey_ref, stop_ref, stop_name,
    destination), NULLs grouped like values; ``batch_id`` is dropped. Because the
    fold is ``max``, duplicated, reordered or already compacted batches give the
    same result.
    """
    keys = ["window_start", "window_end", *HOURLY_KEYS]
    return changelog.groupBy(*keys).agg(F.max("delay_s").alias("delay_s")).select(*HOURLY_COLUMNS)


def filter_hours(hourly: DataFrame, hours: list[str] | None = None) -> DataFrame:
    """Keep the rows whose ``window_start`` is one of ``hours``; no-op for ``None``."""
    if hours is None:
        return hourly
    return hourly.where(F.col("window_start").isin(list(hours)))


def prediction_coverage(visits: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Share of visits carrying a predicted departure, per stop name and ingest hour.

    Columns: stop_name, window_start, visits, predicted, coverage (predicted /
    visits). A data-quality view of the feed: delays can only be measured where
    predictions exist, and predictions appear only for trains close to a stop.
    """
    secs = F.unix_seconds(F.col("ingest_ts"))
    start = secs - F.pmod(secs, F.lit(size_s))
    counted = (visits.groupBy("stop_name", start.alias("_start"))
               .agg(F.count(F.lit(1)).alias("visits"),
                    F.count("expected_departure_s").alias("predicted")))
    return counted.select("stop_name", epoch_utc_text(F.col("_start")).alias("window_start"),
                          "visits", "predicted",
                          (F.col("predicted") / F.col("visits")).cast("double").alias("coverage"))
