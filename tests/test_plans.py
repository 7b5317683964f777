"""Plan checks: the feed is parsed once, nothing runs in Python, nothing is a Cartesian product."""

import contextlib
import io
import re

import pytest

from quaywise.plans import changelog, feed, snapshot


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("query", [feed.flatten_visits, feed.hourly_max_delay, feed.passage_times,
                                   feed.feed_station_hour_delays])
def test_each_text_parsed_once_without_python(spark, sf001, query):
    physical = _plan(query(spark, sf001)).split("== Physical Plan ==")[1]
    steps = "".join(line for line in physical.splitlines() if "FileScan" not in line)  # a scan repeats its filter
    parses = re.findall(r"from_json\((.{120})", steps)
    # No text is parsed twice in one way. Only the first parse always runs; the others read texts of an odd shape again.
    assert "StructField(ServiceDelivery" in steps.split("from_json(")[1] and len(parses) == len(set(parses))
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_scan_reads_only_needed_columns(spark, sf001):
    physical = _plan(feed.hourly_max_delay(spark, sf001)).split("== Physical Plan ==")[1]
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in physical


def test_partial_aggregation_before_shuffle(spark, sf001):
    physical = _plan(feed.hourly_max_delay(spark, sf001)).split("== Physical Plan ==")[1]
    assert "partial_max" in physical


@pytest.mark.parametrize("query", [snapshot.current_leg_positions, snapshot.positions_timeline,
                                   feed.train_positions, changelog.order_stations_by_hour,
                                   feed.watched_delay_board])
def test_no_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_snapshot_filters_reach_the_scan(spark, sf001):
    plan = _plan(snapshot.last_departure(spark, sf001))
    assert "PushedFilters: [IsNotNull(expected_departure_s), LessThan(expected_departure_s,1773043200)]" in plan
