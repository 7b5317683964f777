"""Predictions and calls against brute force, on made-up sweeps."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from quaywise.operators import calls, predictions, quantiles
from quaywise.plans import changelog, publish
from quaywise.plans import predictions as plans
from quaywise.sources.schema import VISITS
from quaywise.streaming import jobs, revisions

from feed_builder import envelope, records, response, visit

START = 1773036000


def visits_of(spark, rows):
    """rows: (journey, stop, name, destination, ingest second, aimed, expected)"""
    data = [(j, s, name, to, dt.datetime.fromtimestamp(at, dt.timezone.utc), aimed, expected, None, None)
            for j, s, name, to, at, aimed, expected in rows]
    return spark.createDataFrame(data, VISITS)


def told(spark, *sweeps, journey="J", stop="S"):
    return visits_of(spark, [(journey, stop, "A", "B", at, None, p) for at, p in sweeps])


@pytest.fixture(scope="module")
def sweeps():
    """Random sweeps of 12 calls: call -> {sweep: prediction or None}."""
    rng, found = random.Random(4), {}
    for call in [(f"J{j}", f"S{s}") for j in range(4) for s in range(3)]:
        leaves = START + rng.randrange(600, 3000)
        found[call] = {START + rng.randrange(3600): rng.choice([None, leaves, leaves, leaves + 60, leaves - 120]) for _ in range(40)}
    return found


@pytest.fixture(scope="module")
def visits(spark, sweeps):
    rows = [(*call, "A", "B", at, None, p) for call, seen in sweeps.items() for at, p in seen.items()]
    rows += [(*row[:5], None, row[6] and row[6] - 5) for row in rows[::3]]  # a second label with a smaller prediction
    random.Random(1).shuffle(rows)
    return visits_of(spark, [*rows, (None, "S", "A", "B", START, None, START), ("J", None, "A", "B", START, None, START)])


def runs(seen):
    found = []
    for at, p in sorted(seen.items()):
        if found and found[-1][1] == p:
            found[-1][2] += 1
        else:
            found.append([at, p, 1])
    return found


def test_history_equals_brute_force(visits, sweeps):
    expected = []
    for call, seen in sweeps.items():
        told = runs({at: p for at, p in seen.items() if p is not None})
        expected += [(*call, at, after[0] if after else None, p, n) for (at, p, n), after in zip(told, [*told[1:], None])]
    got = predictions.prediction_history(predictions.sweep_predictions(visits))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))


def test_a_prediction_that_returns_is_a_new_revision(spark):
    got = predictions.prediction_history(predictions.sweep_predictions(told(spark, (5, 100), (1, 100), (3, 200), (9, 100))))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, 3, 100, 1), (3, 5, 200, 1), (5, None, 100, 2)]


def test_history_job_leaves_the_same_table_when_run_again(spark, odd):
    first = plans.prediction_history_job(spark, odd, table="prediction_history_test").collect()
    again = plans.prediction_history_job(spark, odd, table="prediction_history_test")
    assert first and sorted(map(str, first)) == sorted(map(str, again.collect()))
    assert again.inputFiles() == spark.table("prediction_history_test").inputFiles()


def test_stale_calls_equal_brute_force_and_shrink_with_n(visits, sweeps):
    told, before = predictions.sweep_predictions(visits), None
    for n in (1, 2, 3, 5):
        expected = set()
        for call, seen in sweeps.items():
            early = runs({at: p for at, p in seen.items() if p is not None and at < p})
            if early and early[-1][2] >= n:
                at, p, length = early[-1]
                expected.add((*call, p, at, length))
        got = {tuple(r) for r in predictions.stale_predictions(told, n).collect()}
        assert got == expected and (before is None or got <= before)
        before = got


def test_accuracy_equals_brute_force(visits, sweeps):
    errors = defaultdict(list)
    for seen in sweeps.values():
        made = {at: p for at, p in seen.items() if p is not None}
        outcome = made[max(made)]
        if max(seen) >= outcome:
            for at, p in made.items():
                if at < outcome and at != max(made):
                    errors[(outcome - at) // 60].append(p - outcome)
    got = {r.lead_min: (r.predictions, r.mean_error_s, r.mean_abs_error_s)
           for r in predictions.prediction_accuracy(predictions.call_sweeps(visits)).collect()}
    assert errors and got == {k: (len(e), pytest.approx(sum(e) / len(e)), pytest.approx(sum(map(abs, e)) / len(e)))
                              for k, e in errors.items()}


def test_matching_two_pollers_equals_brute_force(visits, sweeps, spark):
    rng, matched = random.Random(5), None
    ours = {call: {at + rng.randrange(-90, 90): p for at, p in seen.items() if p} for call, seen in sweeps.items()}
    ours[("J9", "S0")] = {START: START + 60}
    mine = predictions.sweep_predictions(visits_of(spark, [(*c, "A", "B", at, None, p) for c, seen in ours.items() for at, p in seen.items()]))
    for within in (0, 20, 120):
        expected = {}
        for call, seen in ours.items():
            theirs = sorted((at, p) for at, p in sweeps.get(call, {}).items() if p)
            times = [at for at, _ in theirs]
            for at in seen:
                close = theirs[bisect_left(times, at - within):bisect_right(times, at + within)]
                expected[(*call, at)] = min(close, key=lambda t: (abs(t[0] - at), t[0]))[1] if close else None
        found = predictions.match_predictions(mine, predictions.sweep_predictions(visits), within)
        got = {(r.journey_ref, r.stop_ref, r.sweep_s): r.matched_departure_s for r in found.collect()}
        assert got == expected
        count = sum(v is not None for v in got.values())
        assert matched is None or count >= matched
        matched = count
    by_stop = {r.stop_ref: r for r in predictions.poll_feed_match(mine, mine.limit(0), 120).collect()}
    assert by_stop["S0"].matched == 0 and by_stop["S0"].mean_diff_s is None and by_stop["S0"].predictions > 0


def test_board_shows_the_latest_known_and_ranks_within_a_stop(spark):
    rng, rows = random.Random(6), []
    for j in range(300):  # a hub with trains in the same minutes and seconds
        rows.append((f"J{j}", "HUB" if j % 3 else f"S{j % 9}", "HUB", "END", START, START + 60 * rng.randrange(30), None))
    rows += [("J1", "HUB", None, "NEW", START + 5, None, START + 900), ("J1", "HUB", "OLD", None, START + 2, None, START + 1800),
             ("J1", "HUB", "ÉTANG", None, START + 2, None, START + 60)]
    got = calls.departure_board(visits_of(spark, rows), START + 120).collect()
    by_stop = defaultdict(list)
    for r in got:
        by_stop[r.stop_ref].append((r.departure_s, r.journey_ref, r.board_rank))
    for trains in by_stop.values():
        assert [t[2] for t in sorted(trains)] == list(range(1, len(trains) + 1)) and min(trains)[0] >= START + 120
    first = next(r for r in got if r.journey_ref == "J1")
    assert (first.stop_name, first.destination, first.expected_departure_s) == ("ÉTANG", "NEW", START + 900)


def test_waits_count_equal_seconds_once_and_cross_hours(spark):
    hour = START - START % 3600
    times = [hour + 600, hour + 600, hour + 1200, hour + 3600 + 300, hour + 3 * 3600]
    rows = [(f"J{i}", f"S{i % 2}", None, "B", START, t, None) for i, t in enumerate(times)]
    got = {r.hour_start[11:13]: (r.gaps, r.mean_gap_s, r.mean_wait_s) for r in
           calls.station_wait_times(visits_of(spark, rows)).collect()}
    assert got == {"06": (1, 600, 300), "07": (1, 2700, 1350), "09": (1, 6900, 3450)}


def test_quantiles_of_merged_summaries_lie_near_exact_ones(spark, sf001):
    exact = defaultdict(list)
    for r in changelog.compact_delay_changelog(spark, sf001).where("delay_s is not null").collect():
        exact[(r.stop_name, r.window_start)].append(r.delay_s)
        exact[(r.stop_name, quantiles.WHOLE_PERIOD)].append(r.delay_s)
    got = {(r.stop_name, r.period): r for r in publish.delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        row = got[key]
        assert row.delays == len(values) and row.p50_s <= row.p90_s <= row.p99_s
        for name, q in quantiles.QUANTILES.items():
            assert row[name] in values
            assert sum(v < row[name] for v in values) / len(values) <= q + 0.02
            assert sum(v <= row[name] for v in values) / len(values) >= q - 0.02


def test_large_summaries_merge_within_their_error(spark):
    delays = spark.range(200_000).selectExpr("'A' as stop_name", "cast(id % 50 as string) as window_start",
                                             "cast(pow(id % 9973, 2) as bigint) as delay_s")
    merged = quantiles.merge_summaries(quantiles.summarise_delays(delays), "stop_name")
    row = quantiles.delay_quantiles(merged.selectExpr("stop_name", "'x' as window_start", "delays", "summary")).where("period = 'x'").first()
    for name, q in quantiles.QUANTILES.items():
        assert abs(delays.where(delays.delay_s <= row[name]).count() / 200_000 - q) < 0.02


def revised(rows):
    """What the stream should emit for (partition, offset, second, {call: prediction})."""
    last, out = {}, []
    for partition, offset, at, made in sorted(rows, key=lambda r: (r[1], r[0])):
        for call, p in made.items():
            old = last.get(call)
            if old and at <= old[0]:
                continue
            if not old or old[1] != p:
                out.append((partition, offset, *call, at, old and old[1], p))
            last[call] = (at, p)
    return out


def test_revisions_are_emitted_once_across_batches_and_restarts(spark, tmp_path):
    rng, rows = random.Random(7), []
    for offset in range(30):
        for partition in (0, 1):
            at = START + 60 * offset - rng.choice([0, 0, 0, 200])  # some records land late
            rows.append((partition, offset, at, {(f"J{j}", "S"): START + 3600 + 60 * rng.randrange(3) for j in range(3)}))
    text = "%Y-%m-%dT%H:%M:%SZ"

    def land(part):
        made = [(p, o, envelope(response([visit(j, s, expected=dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime(text))
                                          for (j, s), t in told.items()])),
                 dt.datetime.fromtimestamp(at, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")) for p, o, at, told in part]
        records(spark, made).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")

    def run():
        messages = jobs.feed_messages(spark, f"{tmp_path}/topic", keep_position=True)
        jobs.await_all([revisions.start_prediction_revisions(messages, f"{tmp_path}/out", f"{tmp_path}/state", {"availableNow": True})])
        return sorted(map(str, map(tuple, spark.read.schema(revisions.REVISIONS).parquet(f"{tmp_path}/out").collect())))

    for end in (20, 20, 60):  # the second run finds nothing new
        done = spark.read.parquet(f"{tmp_path}/topic").count() if (tmp_path / "topic").exists() else 0
        if end > done:
            land(rows[done:end])
        assert run() == sorted(map(str, revised(rows[:end])))


def test_calls_are_forgotten_once_the_feed_is_past_them(spark, tmp_path):
    def land(offset, journey, hhmm):
        msg = envelope(response([visit(journey, "S", expected="2026-03-09T09:00:00Z")]))
        records(spark, [(0, offset, msg, f"2026-03-09T{hhmm}:00")]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")

    kept = []
    for offset, (journey, hhmm) in enumerate([("J1", "05:00"), ("J2", "10:00"), ("J3", "10:01")]):
        land(offset, journey, hhmm)
        messages = jobs.feed_messages(spark, f"{tmp_path}/topic", keep_position=True)
        query = revisions.start_prediction_revisions(messages, f"{tmp_path}/out", f"{tmp_path}/state", {"availableNow": True})
        jobs.await_all([query])
        kept.append(query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"])
    assert kept[-1] == 2 and spark.read.parquet(f"{tmp_path}/out").count() == 3
