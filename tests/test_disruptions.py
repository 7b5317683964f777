"""Incidents, connections and repairs against brute force, on made-up trains."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from quaywise.operators import delays
from quaywise.operators.disruptions import disruption_incidents, missed_connections
from quaywise.operators.flatten import flatten_visits
from quaywise.plans import disruptions
from quaywise.sources import tables
from quaywise.sources.feed import decode_messages
from quaywise.sources.schema import HOURLY_COLUMNS

START = 1773036000
COLUMNS = ["journey_ref", "stop_ref", "line_ref", "destination", "aimed_arrival_s", "expected_arrival_s",
           "aimed_departure_s", "expected_departure_s"]


@pytest.fixture(scope="module")
def calls():
    """Four hours of trains, some on time, some late, some without a line, headsign or prediction."""
    rng, found = random.Random(8), []
    for i in range(400):
        aimed, late = START + rng.randrange(4 * 3600), rng.choice([0, 0, 0, 299, 300, 900, -60])
        found.append((f"J{i}", f"S{i % 3}", rng.choice(["L1", "L2", None]), rng.choice(["A", "B", None]),
                      rng.choice([aimed - 30, None]), rng.choice([aimed - 30 + late, None]),
                      aimed, rng.choice([aimed + late, aimed + late, None])))
    return found


@pytest.fixture(scope="module")
def visits(spark, calls):
    at = dt.datetime.fromtimestamp(START, dt.timezone.utc)
    stale = [(*c[:4], *(v and v + 5000 for v in c[4:]), at - dt.timedelta(hours=1)) for c in calls if None not in c][::3]
    types = ", ".join(f"{c} {'long' if c.endswith('_s') else 'string'}" for c in COLUMNS)
    return spark.createDataFrame([*((*c, at) for c in calls), *stale, (*calls[0], at)], f"{types}, ingest_ts timestamp").repartition(3)


def test_incidents_equal_brute_force_and_shrink_with_quiet_time(visits, calls):
    before = None
    for quiet in (60, 300, 900, 5000):
        expected = []
        for line in ("L1", "L2", None):
            late = sorted((c[6], c[0], c[1], c[7] - c[6]) for c in calls if c[2] == line and c[7] and c[7] - c[6] >= 300)
            runs = []
            for call in late:
                if runs and call[0] - runs[-1][-1][0] <= quiet:
                    runs[-1].append(call)
                else:
                    runs.append([call])
            expected += [(line, r[0][0], r[-1][0], len(r), len({c[1] for c in r}), len({c[2] for c in r}), max(c[3] for c in r)) for r in runs]
        got = [tuple(r) for r in disruption_incidents(visits, quiet_s=quiet).collect()]
        assert Counter(got) == Counter(expected) and (before is None or len(got) <= before)
        before = len(got)


def test_connections_equal_brute_force(visits, calls):
    planned, missed = Counter(), Counter()
    for a in calls:
        for b in calls:
            if a[1] == b[1] and a[4] and a[3] and b[3] and a[3] != b[3] and 120 <= b[6] - a[4] <= 900:
                key = (a[1], a[3], b[3])
                planned[key] += 1
                missed[key] += (b[7] or b[6]) - (a[5] or a[4]) < 120
    got = {tuple(r)[:3]: (r.connections, r.missed) for r in missed_connections(visits).collect()}
    assert sum(missed.values()) and got == {key: (n, missed[key]) for key, n in planned.items()}


def test_a_repaired_table_is_complete_and_needs_no_second_repair(spark, odd):
    corrections = disruptions.repair_late_delays_job(spark, odd, table="live_delays_test").collect()
    complete = delays.hourly_max_delay(flatten_visits(decode_messages(tables.relay_records(spark, odd))))
    assert corrections
    assert Counter(spark.table("live_delays_test").select(*HOURLY_COLUMNS).collect()) == Counter(complete.collect())
    files = spark.table("live_delays_test").inputFiles()
    assert disruptions.repair_delays(complete, "live_delays_test").isEmpty()
    assert spark.table("live_delays_test").inputFiles() == files
