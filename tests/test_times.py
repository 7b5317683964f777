from pyspark.sql import functions as F

from quaywise.functions.times import departure_delay, iso_to_epoch, leg_progress, utc_text

CASES = [
    ("2026-03-09T08:53:10.000Z", 1773046390),
    ("2026-03-09T08:53:10Z", 1773046390),
    ("2026-03-09T08:53:10.000+01:00", 1773042790),
    ("2026-03-09T08:53:10-02:30", 1773055390),
    ("2026-03-09T08:53:10.123456789Z", 1773046390),
    ("2026-03-09 08:53:10", None),
    ("2026-03-09T08:53:10", None),
    ("", None),
    ("N/A", None),
    ("2026-02-30T08:00:00Z", None),
    ("2026-03-09T24:00:00Z", None),
    (None, None),
]


def _epochs(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    return [r.e for r in df.select(iso_to_epoch("t").alias("e")).collect()]


def test_iso_to_epoch_accepts_only_iso_with_zone(spark):
    assert _epochs(spark) == [e for _, e in CASES]


def test_iso_to_epoch_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert _epochs(spark) == [e for _, e in CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_text_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1773043200))).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == "2026-03-09 08:00:00"


def test_delay_and_progress(spark):
    df = spark.createDataFrame([(1100, 1130, 1000, 900, 1300), (None, 5, 1000, 1000, 1000)],
                               "e long, a long, now long, dep long, arr long")
    rows = df.select(departure_delay("e", "a").alias("d"),
                     leg_progress("now", "dep", "arr").alias("p")).collect()
    assert rows[0].d == -30 and rows[0].p == 25.0
    assert rows[1].d is None and rows[1].p is None
