import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quaywise.operators.flatten import flatten_visits
from quaywise.streaming import jobs

from feed_builder import envelope, response, ts, visit

REPLAY = {"availableNow": True}
ONE_PER_BATCH = {"maxFilesPerTrigger": "1"}
# Made-up batches as (ingest time, delay in seconds); the last one is late.
BATCHES = [("10:10", 5), ("10:20", 9), ("10:30", 1), ("12:00", 2), ("12:30", 3), ("10:40", 99)]


def _land(folder, batches):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    for i, (hhmm, delay) in enumerate(batches):
        msg = envelope(response([visit("J", "S", aimed="2026-03-09T13:00:00Z",
                                       expected=f"2026-03-09T13:00:{delay:02d}Z"
                                       if delay < 60 else "2026-03-09T13:01:39Z")]))
        table = pa.table({
            "key": pa.array([None], pa.binary()), "value": pa.array([msg.encode()], pa.binary()),
            "topic": ["t"], "partition": pa.array([0], pa.int32()), "offset": pa.array([i], pa.int64()),
            "timestamp": pa.array([ts(f"2026-03-09T{hhmm}:00")], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0], pa.int32())})
        path = f"{folder}/r-{i:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


@pytest.fixture(scope="module")
def topic():
    folder = tempfile.mkdtemp(prefix="quaywise-topic-") + "/topic"
    _land(folder, BATCHES)
    return folder


def _hours(rows):
    return [(r.window_start[11:13], r.delay_s) for r in rows]


def test_update_mode_memory_table_appends_touched_keys(spark, topic):
    visits = jobs.feed_visits(spark, topic, ONE_PER_BATCH)
    query = jobs.start_memory_changelog(visits, "update_mode_test", REPLAY)
    jobs.await_all([query])
    assert sorted(_hours(spark.table("update_mode_test").collect())) == \
        [("10", 5), ("10", 9), ("10", 9), ("12", 2), ("12", 3)]
    dropped = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    assert dropped == 1


def test_failing_branch_stops_the_job(spark, topic):
    visits = jobs.feed_visits(spark, topic)
    # A publisher into a table that does not exist fails on its first batch.
    bad = jobs.publish_complete(jobs.hourly_delay_stream(visits), "no_such_table_here",
                                tempfile.mkdtemp(prefix="quaywise-bad-"), REPLAY)
    with pytest.raises(Exception):
        jobs.await_all([bad])
    assert not bad.isActive


def test_memory_snapshot_holds_whole_result(spark, topic):
    visits = jobs.feed_visits(spark, topic)
    jobs.await_all([jobs.start_memory_snapshot(jobs.hourly_delay_stream(visits), "snapshot_test", REPLAY)])
    assert sorted(_hours(spark.table("snapshot_test").collect())) == [("10", 99), ("12", 3)]


def test_schema_from_sample(spark):
    from quaywise.sources.schema import schema_from_sample

    path = tempfile.mkdtemp(prefix="quaywise-sample-") + "/sample.json"
    with open(path, "w") as f:
        f.write(envelope(response([visit()])).replace(",", ",\n"))
    schema = schema_from_sample(spark, path)
    assert schema.fieldNames() == ["data"]
