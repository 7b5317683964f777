"""Order and repetition of feed records never change the folded results."""

from pyspark.sql import functions as F

from quaywise.operators.delays import hourly_max_delay
from quaywise.operators.flatten import flatten_visits
from quaywise.operators.positions import passage_times, positions_at
from quaywise.sources.feed import decode_messages
from quaywise.sources.tables import feed_records


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_and_reordered_records(spark, odd):
    raw = feed_records(spark, odd)
    shaken = raw.unionByName(raw.sample(fraction=0.5, seed=11)).orderBy(F.rand(5)).repartition(7)
    once = flatten_visits(decode_messages(raw))
    twice = flatten_visits(decode_messages(shaken))
    assert _same(hourly_max_delay(once), hourly_max_delay(twice))
    assert _same(passage_times(once), passage_times(twice))


def test_progress_strictly_inside_the_leg(spark, sf001):
    passages = passage_times(flatten_visits(decode_messages(feed_records(spark, sf001))))
    rows = positions_at(passages, list(range(1773036000, 1773050401, 600))).collect()
    assert rows and all(0 < r.progress_pct < 100 for r in rows)
    assert all(r.expected_departure_s < r.as_of_s < r.expected_arrival_s for r in rows)
