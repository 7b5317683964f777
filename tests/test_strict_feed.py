"""Malformed messages give no visit and are quarantined; one bad element costs only itself. All input is made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quaywise.operators import flatten
from quaywise.operators.journeys import delay_along_journey
from quaywise.operators.schema_inference import json_paths
from quaywise.plans import feed, publish
from quaywise.sources.feed import decode_messages
from quaywise.streaming import replays

CALL = {"StopPointName": [{"value": "A"}], "DestinationDisplay": [{"value": "B"}], "AimedDepartureTime": "2026-03-09T08:00:00Z"}
RESPONSE = {"Siri": {"ServiceDelivery": {"StopMonitoringDelivery": [{"MonitoredStopVisit": [
    {"MonitoringRef": {"value": "S"}, "MonitoredVehicleJourney": {"MonitoredCall": CALL}}]}]}}}
GOOD = json.dumps({"data": [RESPONSE]})
NOW = dt.datetime(2026, 3, 9, 8)


def messages(spark, values):
    rows = [(0, i, v if v is None or isinstance(v, bytes) else v.encode(), NOW) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    return decode_messages(raw, keep_position=True)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_one_strict_json_object_is_accepted(spark, ansi):
    bad = [GOOD + " tail", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD.replace("A", "é").encode("latin-1"), "", "[]", "5",
           GOOD + "]", GOOD + "] more", GOOD + "}", GOOD[:-1], GOOD.replace('"S"', "NaN"), '{"x": NaN}', '{"data": [NaN]}',
           GOOD + ',{"end":"1"}]', GOOD + ', "x": 1']
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = messages(spark, [GOOD, None, '{"data": []}', json.dumps({"data": [{"fault": {}}]}), *bad])
        assert [r.offset for r in flatten.flatten_visits(got, carry=("offset",)).collect()] == [0]
        reasons = {r.offset: r.reason for r in flatten.quarantine_records(got).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert reasons == {1: "null_value", 2: "no_data", 3: "no_visits"} | {i: "malformed" for i in range(4, 4 + len(bad))}


def test_a_bad_element_leaves_its_neighbours(spark):
    got = messages(spark, [json.dumps({"data": ["text", RESPONSE, 7, None, RESPONSE]})])
    assert flatten.flatten_visits(got).count() == 2
    faults = {r.response_index: r.is_fault for r in flatten.feed_responses(got).collect()}
    assert faults == {0: True, 1: False, 2: True, 3: True, 4: False}


def test_time_before_a_line_break_is_refused(spark):
    from quaywise.functions.times import iso_to_epoch
    rows = spark.createDataFrame([("2026-03-09T08:00:00Z\n",), ("2026-03-09T08:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(iso_to_epoch("t")).collect()] == [True, False]


def test_unreadable_messages_are_ignored_by_schema_inference():
    assert json_paths("[" * 200_000) == set()
    assert json_paths('{"a": 1, "\\ud800": 2}') == set()


def test_a_stop_with_two_names_is_one_stop(spark):
    rows = [("J", "S1", "Gare A", 100, 5), ("J", "S1", "A", 100, 5), ("J", "S2", "B", 200, 9)]
    visits = spark.createDataFrame(rows, "journey_ref string, stop_ref string, stop_name string, aimed_departure_s long, delay_s long")
    assert [(r.from_stop, r.to_stop, r.delay_change_s) for r in delay_along_journey(visits).collect()] == [("A", "B", 4)]


def test_streams_read_a_dataset_of_part_files(spark, sf001, tmp_path):
    feed.tables.read_table(spark, sf001, "feed_records").repartition(3).write.parquet(f"{tmp_path}/feed_records.parquet")
    for folder in (sf001, str(tmp_path)):
        live = replays.live_delay_job(spark, folder)
        assert live.count() > 0 and live.exceptAll(feed.hourly_max_delay(spark, folder)).isEmpty()
        assert replays.stream_visits_job(spark, folder).count() == feed.flatten_visits(spark, folder).count()


def test_published_results_stay_as_returned(spark, sf001, odd):
    first = publish.publish_passage_table(spark, sf001)
    rows = first.count()
    publish.publish_passage_table(spark, odd)
    assert first.count() == rows
