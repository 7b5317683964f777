import pytest

from quaywise.operators.positions import (first_arrival, last_departure, next_stops, positions_at,
                                          previous_stops)
from quaywise.operators.reports import progress_by_leg

# Calls as (journey, stop, headsign, departure, arrival); made-up journeys at as_of = 1000.
CALLS = [
    ("RUN", "A", "Z", 900, None), ("RUN", "B", "Z", 1360, 1300), ("RUN", "C", "Z", None, 1800),
    ("TWIN", "A", "Z", 200, None), ("TWIN", "B", "Z", None, 1200),
    ("DWELL", "A", "Z", 400, None), ("DWELL", "B", "Z", 1030, 970), ("DWELL", "C", "Z", None, 1600),
    ("EDGE", "A", "Z", 500, None), ("EDGE", "B", "Z", 1000, 1000), ("EDGE", "C", "Z", None, 1500),
    ("TIE", "A", "Y", 800, None), ("TIE", "A2", "Y", 800, None), ("TIE", "B", "Y", None, 1200),
    ("EARLY", "A", "Z", 1100, None), ("EARLY", "B", "Z", None, 1500),
    ("DONE", "A", "Z", 100, None), ("DONE", "B", "Z", None, 600),
    ("BLIND", "A", "Z", None, None),
    (None, "A", "Z", 900, None), (None, "B", "Z", None, 1100),
]


@pytest.fixture(scope="module")
def passages(spark):
    return spark.createDataFrame(
        CALLS, "journey_ref string, stop_name string, destination string, "
               "expected_departure_s long, expected_arrival_s long")


def test_legs_ties_and_strict_bounds(passages):
    rows = positions_at(passages, [1000]).collect()
    got = sorted((r.journey_ref, r.from_stop, r.to_stop, round(r.progress_pct, 9)) for r in rows)
    assert got == [("DWELL", "A", "C", 50.0), ("EDGE", "A", "C", 50.0), ("RUN", "A", "B", 25.0),
                   ("TIE", "A", "B", 50.0), ("TIE", "A2", "B", 50.0), ("TWIN", "A", "B", 80.0)]
    assert all(0 < r.progress_pct < 100 and r.as_of_s == 1000 for r in rows)


def test_progress_by_leg_sums_without_journey(passages):
    rows = progress_by_leg(positions_at(passages, [1000])).collect()
    got = {(r.destination, r.from_stop, r.to_stop): round(r.progress_sum, 9) for r in rows}
    assert got == {("Z", "A", "B"): 105.0, ("Z", "A", "C"): 100.0, ("Y", "A", "B"): 50.0,
                   ("Y", "A2", "B"): 50.0}


def test_as_of_lookups(passages):
    prev = sorted((r.journey_ref, r.stop_name) for r in previous_stops(passages, [1000]).collect())
    assert ("TIE", "A") in prev and ("TIE", "A2") in prev and all(j is not None for j, _ in prev)
    nxt = {r.journey_ref: r.stop_name for r in next_stops(passages, [1000]).collect()}
    assert nxt["DWELL"] == "C" and nxt["RUN"] == "B"
    last = {r.journey_ref: r.expected_departure_s for r in last_departure(passages, 1000).collect()}
    assert last[None] == 900 and last["EDGE"] == 500 and "EARLY" not in last
    first = {r.journey_ref: r.expected_arrival_s for r in first_arrival(passages, 1000).collect()}
    assert first[None] == 1100 and first["EDGE"] == 1500 and "DONE" not in first


def test_many_instants_equal_one_at_a_time(passages):
    instants = [150, 450, 1000, 1250, 1700]
    together = sorted(tuple(r) for r in positions_at(passages, instants).collect())
    apart = sorted(tuple(r) for t in instants for r in positions_at(passages, [t]).collect())
    assert together == apart
