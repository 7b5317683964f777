import random

from pyspark.sql import functions as F

from quaywise.operators.delays import compact_changelog, filter_hours, hourly_max_delay
from quaywise.operators.reports import (avg_delay_by_hour, avg_delay_by_station_hour, hour_members,
                                        order_stations_by_hour, ordered_hour_report, record_count)
from quaywise.sources.schema import HOURLY_DELAYS, VISITS
from feed_builder import ts


def test_station_order_uses_one_hour_for_all(spark):
    cells = spark.createDataFrame(
        [("B", "h1", 10.0), ("B", "h2", 1.0), ("A", "h1", 10.0), ("A", "h2", 5.0), ("C", "h2", 99.0),
         (None, "h1", 50.0), ("D", "h1", None)],
        "stop_name string, window_start string, avg_delay double")
    got = {(r.stop_name, r.window_start): r.station_rank for r in order_stations_by_hour(cells, "h1").collect()}
    assert got == {(None, "h1"): 1, ("A", "h1"): 2, ("A", "h2"): 2, ("B", "h1"): 3, ("B", "h2"): 3,
                   ("C", "h2"): 4, ("D", "h1"): 5}


def test_changelog_reports(spark):
    rows = [(1, "h1", "e1", "J", "S1", "N", "D", None), (2, "h1", "e1", "J", "S1", "N", "D", 30),
            (2, "h1", "e1", "J", "S1", "N", "D", 30), (3, "h1", "e1", "J", "S2", "N", "D", 10),
            (3, "h2", "e2", "K", "S1", "n", "D", None), (4, "h2", "e2", None, "S1", "N", "D", -5)]
    log = spark.createDataFrame(rows, "batch_id long, " + HOURLY_DELAYS.simpleString()[7:-1].replace(":", " "))
    hourly = compact_changelog(log)
    assert hourly.count() == 4
    assert sorted(map(tuple, compact_changelog(hourly.union(hourly)).collect()), key=str) == \
        sorted(map(tuple, hourly.collect()), key=str)
    cells = {(r.stop_name, r.window_start): r.avg_delay for r in avg_delay_by_station_hour(hourly).collect()}
    assert cells == {("N", "h1"): 20.0, ("n", "h2"): None, ("N", "h2"): -5.0}
    hours = {r.window_start: r.avg_delay for r in avg_delay_by_hour(hourly).collect()}
    assert hours == {"h1": 20.0, "h2": -5.0}
    assert {r.window_start: r.hour_rank for r in ordered_hour_report(avg_delay_by_hour(hourly)).collect()} == \
        {"h1": 1, "h2": 2}
    assert sorted(tuple(r) for r in hour_members(hourly).collect()) == [("h1", "e1"), ("h2", "e2")]
    counts = {(r.stop_name, r.window_start): r.records for r in record_count(hourly).collect()}
    assert counts == {("N", "h1"): 2, ("n", "h2"): 1, ("N", "h2"): 1}
    assert filter_hours(hourly, ["h2"]).count() == 2 and filter_hours(hourly, None).count() == 4


def test_hourly_max_delay_hour_edges(spark):
    rows = [("J", "S", "N", "D", ts("2026-03-09T09:59:59"), 0, 5, None, 5),
            ("J", "S", "N", "D", ts("2026-03-09T10:00:00"), 0, 7, None, 7),
            ("J", "S", "N", "D", ts("2026-03-09T10:30:00"), 0, None, None, None),
            ("K", "S", "N", "D", ts("2026-03-09T10:30:00"), 0, None, None, None),
            ("J", "S", "N", "D", ts("2026-03-09T10:40:00"), 0, -30, None, -30)]
    got = sorted(tuple(r) for r in hourly_max_delay(spark.createDataFrame(rows, VISITS)).collect())
    assert got == [("2026-03-09 09:00:00", "2026-03-09 10:00:00", "J", "S", "N", "D", 5),
                   ("2026-03-09 10:00:00", "2026-03-09 11:00:00", "J", "S", "N", "D", 7),
                   ("2026-03-09 10:00:00", "2026-03-09 11:00:00", "K", "S", "N", "D", None)]


def test_station_hour_matrix_pivots_cells(spark):
    from quaywise.operators.reports import station_hour_matrix

    first, second, next_day = "2026-03-09 08:00:00", "2026-03-09 09:00:00", "2026-03-10 08:00:00"
    cells = spark.createDataFrame(
        [("A", first, 1.0), ("A", second, 2.0), ("A", next_day, 3.0), ("B", second, None), (None, first, 4.0), ("B", None, 5.0)],
        "stop_name string, window_start string, avg_delay double")
    grid = station_hour_matrix(cells)
    assert grid.columns == ["stop_name", "day", *(f"{h:02d}" for h in range(24)), "unknown"]
    assert sorted(map(tuple, grid.select("stop_name", "day", "08", "09", "unknown").collect()), key=str) == sorted(
        [("A", "2026-03-09", 1.0, 2.0, None), ("A", "2026-03-10", 3.0, None, None), ("B", "2026-03-09", None, None, None),
         (None, "2026-03-09", 4.0, None, None), ("B", None, None, None, 5.0)], key=str)
    assert station_hour_matrix(cells, ("09",)).columns == ["stop_name", "day", "09"]


def test_delay_along_journey_pairs_consecutive_stops(spark):
    from quaywise.operators.journeys import delay_along_journey

    # Made-up visits: (journey, stop, aimed departure, delay); K's last stop has no aimed time.
    rows = [("J", "A", 100, 10), ("J", "A", 100, 30), ("J", "B", 200, 5), ("J", "C", 300, None),
            ("K", "X", 50, 0), ("K", "Y", 60, 20), ("K", "Z", None, 99), (None, "Q", 10, 1)]
    visits = spark.createDataFrame(
        [(j, s, s, "D", ts("2026-03-09T08:00:00"), a, None, None, d) for j, s, a, d in rows], VISITS)
    got = sorted(tuple(r) for r in delay_along_journey(visits).collect())
    assert got == [("J", "A", "B", 100, 200, 30, 5, -25), ("J", "B", "C", 200, 300, 5, None, None),
                   ("K", "X", "Y", 50, 60, 0, 20, 20)]
