"""Earliest arrivals and delay forecasts, on made-up trains."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from quaywise.operators.forecasts import SIGNALS, forecast_delays, latest_at, train_forecast
from quaywise.operators.reach import earliest_arrivals
from quaywise.plans import travel

START = 1773043200
LEAD = 1800
TIMES = "aimed_arrival_s long, expected_arrival_s long, aimed_departure_s long, expected_departure_s long"
VISIT = "journey_ref string, stop_ref string, ingest_ts timestamp, aimed_departure_s long, expected_departure_s long"


def at(second: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(second, dt.timezone.utc)


def network(seed: int) -> list[tuple]:
    """Sixty trains over four of fifteen stops each, some without a time."""
    rng, calls = random.Random(seed), []
    for journey in range(60):
        now = START + rng.randrange(-600, 7200)
        for stop in rng.sample(range(15), 4):
            arrives, departs = now, now + rng.choice([0, 30, 60])
            calls.append((f"J{journey}", f"S{stop}", rng.choice([arrives, arrives, None]), rng.choice([arrives + 200, None]),
                          departs, rng.choice([departs + 200, None])))
            now = departs + rng.randrange(200, 900)
    return calls


def search(calls: list[tuple], start: str, change: int) -> dict[str, int]:
    """Settle one stop after the other, the soonest first."""
    trains, best, settled = defaultdict(list), {start: START}, set()
    for journey, stop, aimed_a, expected_a, aimed_d, expected_d in calls:
        trains[journey].append((stop, expected_a or aimed_a, expected_d or aimed_d))
    while set(best) - settled:
        stop = min(set(best) - settled, key=best.get)
        settled.add(stop)
        ready = best[stop] + (0 if stop == start else change)
        for train in trains.values():
            for here, _, departs in train:
                if here == stop and departs and departs >= ready:
                    for there, arrives, _ in train:
                        if there != here and arrives and arrives > departs:
                            best[there] = min(best.get(there, arrives), arrives)
    return best


@pytest.mark.parametrize("seed,change", [(1, 120), (2, 120), (3, 0), (3, 1200)])
def test_arrivals_equal_a_search_stop_by_stop(spark, seed, change):
    calls = network(seed)
    visits = spark.createDataFrame([(*c, at(START)) for c in calls], f"journey_ref string, stop_ref string, {TIMES}, ingest_ts timestamp")
    expected = search(calls, "S0", change)
    got = {r.stop_ref: (r.arrival_s, r.travel_s) for r in earliest_arrivals(visits, "S0", START, change).collect()}
    assert len(expected) > 3 and got == {stop: (s, s - START) for stop, s in expected.items()}


def test_a_stop_without_trains_reaches_itself(spark):
    visits = spark.createDataFrame([], f"journey_ref string, stop_ref string, {TIMES}, ingest_ts timestamp")
    assert [tuple(r) for r in earliest_arrivals(visits, "S0", START).collect()] == [("S0", START, 0)]


def test_latest_facts_equal_brute_force(spark):
    rng = random.Random(4)
    facts = {(rng.choice("ab"), rng.randrange(20_000)): float(i) for i in range(60)}
    moments = [(rng.choice("abc"), rng.randrange(-5000, 40_000)) for _ in range(200)] + [*facts][:5]
    got = latest_at(spark.createDataFrame(moments, "key string, at_s long"),
                    spark.createDataFrame([(*k, v) for k, v in facts.items()], "key string, at_s long, value double"))
    expected = {(key, s): facts.get(max((f for f in facts if f[0] == key and f[1] <= s), default=None)) for key, s in moments}
    assert {(r.key, r.at_s): r.value for r in got.collect()} == expected and got.count() == len(expected)


def trains(hours: int = 6) -> list[tuple]:
    """Trains that keep their delay from stop to stop, reported every ten minutes."""
    rng, rows = random.Random(5), []
    for journey in range(60):
        leaves, late = START + rng.randrange(hours * 3600), rng.choice([0, 60, 300, 600])
        for stop in range(5):
            aimed = leaves + 900 * stop
            for sweep in range(leaves - 1800 - leaves % 600, aimed, 600):
                rows.append((f"J{journey}", f"S{stop}", at(sweep + 0.5), aimed, aimed + late + rng.randrange(20)))
    return rows


def test_forecasts_beat_the_timetable_and_ignore_what_comes_later(spark):
    rows, split = trains(), START + 3 * 3600
    visits = spark.createDataFrame(rows, VISIT)
    model = train_forecast(visits, split, LEAD)
    forecast = {(r.journey_ref, r.stop_ref): r for r in forecast_delays(visits, model, split, LEAD).collect()}
    assert len(forecast) > 50 and all(r.aimed_departure_s >= split + LEAD for r in forecast.values())
    error = sum(abs(r.actual_delay_s - r.forecast_delay_s) for r in forecast.values())
    assert error < 0.5 * sum(abs(r.actual_delay_s) for r in forecast.values())

    # From a moment on every train is said to be an hour later; only forecasts made after it may change.
    turn = split + 3600
    late = spark.createDataFrame([(*r[:4], r[4] + 3600 * (r[2].timestamp() > turn)) for r in rows], VISIT)
    again = forecast_delays(late, train_forecast(late, split, LEAD), split, LEAD).collect()
    early = [r for r in again if r.aimed_departure_s - LEAD <= turn]
    assert len(early) > 10
    for r in early:
        assert r.forecast_delay_s == pytest.approx(forecast[r.journey_ref, r.stop_ref].forecast_delay_s, abs=1e-6)


def test_without_a_past_every_train_is_forecast_as_punctual(spark):
    rows = [r for r in trains() if r[2].timestamp() > START + 3600]
    visits = spark.createDataFrame(rows, VISIT)
    model = train_forecast(visits, START, LEAD)
    assert len(model.coefficients) == len(SIGNALS)
    forecast = forecast_delays(visits, model, START, LEAD).collect()
    assert forecast and all(abs(r.forecast_delay_s) < 1 for r in forecast)


def test_the_job_saves_its_model_and_forecasts_every_call(spark, odd, tmp_path):
    path = f"{tmp_path}/model"
    forecast = travel.delay_forecast_job(spark, odd, model_path=path).collect()
    assert os.path.isdir(path) and len({r[:2] for r in forecast}) == len(forecast) >= 100
    assert None not in [r.forecast_delay_s for r in forecast]
    assert (sum(abs(r.actual_delay_s - r.forecast_delay_s) for r in forecast)
            < sum(abs(r.actual_delay_s) for r in forecast))
