from quaywise.operators.flatten import feed_responses, flatten_visits, quarantine_records
from quaywise.sources.feed import decode_messages

from feed_builder import FAULT, envelope, records, response, visit

T = "2026-03-09T08:00:00Z"


def _visits(spark, values):
    rows = [(0, i, v, "2026-03-09T08:00:05") for i, v in enumerate(values)]
    return flatten_visits(decode_messages(records(spark, rows))).collect()


def test_bad_messages_yield_nothing_and_never_fail(spark):
    assert _visits(spark, [None, "{trunc", "[]", '{"data": []}', '{"data": {}}', "42"]) == []


def test_fault_beside_good_response(spark):
    good = response([visit(aimed=T, expected="2026-03-09T08:01:00.000Z")])
    rows = _visits(spark, [envelope(FAULT, good)])
    assert len(rows) == 1 and rows[0].delay_s == 60


def test_two_deliveries_and_label_cross_product(spark):
    msg = envelope(response([visit("J1")], [visit("J2", names=("A", "B"), heads=("X", "Y"))]))
    rows = _visits(spark, [msg])
    assert sorted((r.journey_ref, r.stop_name, r.destination) for r in rows) == [
        ("J1", "STOP A", "END"), ("J2", "A", "X"), ("J2", "A", "Y"), ("J2", "B", "X"), ("J2", "B", "Y")]


def test_missing_or_empty_labels_drop_the_visit(spark):
    msg = envelope(response([visit("J1", heads=()), visit("J2", drop=("DestinationDisplay",)),
                             visit("J3", names=())]))
    assert _visits(spark, [msg]) == []


def test_bad_times_are_null_and_keep_the_row(spark):
    msg = envelope(response([visit(aimed="N/A", expected="2026-03-09 08:00:00",
                                   arrival="2026-03-09T08:00:00+01:00")]))
    (row,) = _visits(spark, [msg])
    assert row.aimed_departure_s is None and row.expected_departure_s is None and row.delay_s is None
    assert row.expected_arrival_s == 1773039600


def test_strings_are_kept_exactly(spark):
    msg = envelope(response([visit(names=("NAME",))])).replace(
        '"NAME"', r'" L\u0027\u00c9TANG, \u2013 N "')
    (row,) = _visits(spark, [msg])
    assert row.stop_name == " L'ÉTANG, – N "


def test_repeated_records_repeat_rows(spark):
    msg = envelope(response([visit()]))
    assert len(_visits(spark, [msg, msg])) == 2


def test_quarantine_reasons(spark):
    good = envelope(response([visit()]))
    rows = [(0, 0, None, T[:19]), (0, 1, "{trunc", T[:19]), (0, 2, '{"x": 1}', T[:19]),
            (0, 3, '{"data": []}', T[:19]), (0, 4, envelope(FAULT), T[:19]),
            (0, 5, envelope(response([visit(heads=())])), T[:19]), (0, 6, good, T[:19]),
            (0, 7, envelope(FAULT, response([visit()])), T[:19]), (0, 8, "[1]", T[:19])]
    got = {r.offset: r.reason for r in
           quarantine_records(decode_messages(records(spark, rows), keep_position=True)).collect()}
    assert got == {0: "null_value", 1: "malformed", 2: "no_data", 3: "no_data", 4: "no_visits",
                   5: "no_visits", 8: "malformed"}


def test_feed_responses_shape(spark):
    msg = envelope(FAULT, response([visit(), visit()], [visit()]), response())
    rows = feed_responses(decode_messages(records(spark, [(1, 7, msg, T[:19])]), keep_position=True)).collect()
    got = sorted((r.response_index, r.is_fault, r.delivery_count, r.visit_count) for r in rows)
    assert got == [(0, True, 0, 0), (1, False, 2, 3), (2, False, 0, 0)]
