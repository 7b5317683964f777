import datetime as dt
import random

from quaywise.operators.lateness import late_dropped_visits, record_watermarks
from quaywise.sources.feed import decode_messages

from feed_builder import envelope, records, response, visit


def test_block_prefix_maximum_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 3, 9, 5, 0)
    # Made-up records over 3 partitions with jittered times, some landing late.
    rows = [(p, o, None, (start + dt.timedelta(seconds=60 * o + rng.randint(-3000, 300))).isoformat())
            for o in range(40) for p in range(3)]
    msgs = decode_messages(records(spark, rows), keep_position=True)
    got = {(r.partition, r.offset): r.watermark_ts for r in
           record_watermarks(msgs, delay_s=10, offsets_per_block=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    latest = None
    for p, o, _, t in ordered:
        expected = None if latest is None else latest - dt.timedelta(seconds=10)
        mark = got[(p, o)]
        assert (mark.replace(tzinfo=None) if mark else None) == expected
        ts = dt.datetime.fromisoformat(t)
        latest = ts if latest is None else max(latest, ts)


def test_late_visits_are_those_of_closed_hours(spark):
    msg = envelope(response([visit("J", "S")]))
    rows = [(0, 0, msg, "2026-03-09T10:10:00"), (0, 1, msg, "2026-03-09T12:00:00"),
            (0, 2, msg, "2026-03-09T10:40:00"), (0, 3, msg, "2026-03-09T11:59:55"),
            (0, 4, msg, "2026-03-09T11:59:49")]
    got = late_dropped_visits(decode_messages(records(spark, rows), keep_position=True)).collect()
    assert sorted((r.ingest_ts.replace(tzinfo=None).isoformat(), r.watermark_ts.replace(tzinfo=None).isoformat())
                  for r in got) == [("2026-03-09T10:40:00", "2026-03-09T11:59:50")]


def test_records_without_visits_move_no_watermark(spark):
    msg = envelope(response([visit("J", "S")]))
    rows = [(0, 0, msg, "2026-03-09T08:10:00"), (0, 1, envelope(response([])), "2026-03-09T12:00:00"),
            (0, 2, None, "2026-03-09T13:00:00"), (0, 3, msg, "2026-03-09T08:05:00")]
    assert late_dropped_visits(decode_messages(records(spark, rows), keep_position=True)).isEmpty()
