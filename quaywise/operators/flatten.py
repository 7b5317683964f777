"""From raw stop-monitoring messages to typed stop visits.

``flatten_visits`` is one shuffle-free stage: parse the JSON once against the
fixed schema, unnest responses, deliveries and visits, pick the seven leaves,
unnest the stop-name and headsign labels independently (their cross product),
and convert the three call times to epoch seconds. Every unnesting is an inner
``explode``: a NULL, missing or empty array at any level yields no row, which is
how error bodies and unusable visits drop out. ``quarantine_records`` lists the
records that drop out entirely, with the reason, so nothing vanishes unseen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywise.functions.times import departure_delay, iso_to_epoch
from quaywise.sources.schema import DETAILED_RESPONSE, RESPONSE, VISIT_COLUMNS


# What a text must keep to, to count as JSON; "broken" is NULL when all of it fitted the schema it was read with.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def _listed(text: Column, fields: str) -> Column:
    """The text parsed as the first of two objects in a list; the second tells the text's length.

    The parser stops where the first value ends, so a text parsed by itself could go on with
    anything. In the list, whatever stands beside the object breaks it or adds to it.
    """
    wrapped = F.concat(F.lit('{"list":['), text, F.lit(',{"end":"'), F.length(text).cast("string"), F.lit('"}]}'))
    return F.from_json(wrapped, f"struct<list:array<struct<{fields},end:string>>,broken:string>", STRICT_JSON)


def _is_whole(listed: Column, text: Column) -> Column:
    """Whether the text was one object and nothing more."""
    return F.coalesce((F.array_size(listed["list"]) == 2)
                      & (F.get(listed["list"], F.lit(1))["end"] == F.length(text).cast("string")), F.lit(False))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object (not an array, scalar or broken text)."""
    text = F.col(text) if isinstance(text, str) else text
    return _with(_listed(text, "data:string"), lambda p: p["broken"].isNull() & _is_whole(p, text))


def parse_response(body: Column, schema: StructType = RESPONSE) -> Column:
    """A response known to be JSON, parsed against the fixed response schema."""
    return F.from_json(body, schema, STRICT_JSON)


def parse_body(body: Column | str) -> Column:
    """The body of one single-stop poll as a parsed response; NULL unless it is one JSON object."""
    body = F.col(body) if isinstance(body, str) else body

    def read(p: Column) -> Column:
        first = F.get(p["list"], F.lit(0))
        return (F.when(p["broken"].isNull(), F.when(_is_whole(p, body), F.struct(first["Siri"].alias("Siri"))))
                .when(is_json_object(body), parse_response(body)))

    return _with(_listed(body, f"Siri:{RESPONSE['Siri'].dataType.simpleString()}"), read)


def with_envelope(text: Column | str, use: Callable[[Column, Column], Column], schema: StructType = RESPONSE) -> Column:
    """``use(is_object, responses)`` of a message, which is parsed once.

    ``is_object`` tells whether the message is one JSON object, ``responses`` is its ``data``
    array, parsed, or NULL. A message whose fields all have their usual types needs one parse.
    Only one that has another shape somewhere is read again response by response, so that
    an odd response costs none of its neighbours. Bad text gives NULL, never an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    texts = _listed(text, "data:array<string>")["list"]

    def read(p: Column) -> Column:
        odd = p["broken"].isNotNull() & p["list"].isNotNull()
        whole = F.when(odd, is_json_object(text)).otherwise(_is_whole(p, text))
        responses = (F.when(odd, F.transform(F.get(texts, F.lit(0))["data"], lambda r: parse_response(r, schema)))
                     .otherwise(F.get(p["list"], F.lit(0))["data"]))
        return _with(F.struct(whole.alias("whole"), responses.alias("responses")),
                     lambda e: use(e["whole"], F.when(e["whole"], e["responses"])))

    return _with(_listed(text, f"data:array<{schema.simpleString()}>"), read)


def parse_envelopes(messages: DataFrame, schema: StructType = RESPONSE) -> Column:
    """The parsed responses in the ``data`` array of each message; NULL for anything but one JSON object."""
    return with_envelope(messages["value"], lambda whole, responses: responses, schema)


def _deliveries(response: Column) -> Column:
    return response["Siri"]["ServiceDelivery"]["StopMonitoringDelivery"]


def responses_to_visits(responses: DataFrame, response: Column | str = "response",
                        ingest_ts: str = "ingest_ts", carry: tuple[str, ...] = (), details: bool = False) -> DataFrame:
    """One response per row -> one visit per (delivery, visit, name, headsign).

    Shared by the Kafka feed (responses exploded from envelopes) and the landing
    log (one response body per row). ``response`` is a parsed response column or
    an expression; it is consumed directly by the first ``explode`` so a parsing
    expression appears once in the plan. ``carry`` names extra columns kept on
    every visit, such as the record's partition and offset; ``details`` adds ``line_ref``
    and ``aimed_arrival_s`` as the last columns and needs responses parsed with them.
    """
    response = F.col(response) if isinstance(response, str) else response
    carried = [F.col(c) for c in carry]
    deliveries = responses.select(
        *carried,
        F.explode(_deliveries(response)).alias("d"),
        F.col(ingest_ts).alias("ingest_ts"))
    visits = deliveries.select(*carried, F.explode(F.col("d")["MonitoredStopVisit"]).alias("v"),
                               "ingest_ts")
    call = F.col("v")["MonitoredVehicleJourney"]["MonitoredCall"]
    picked = visits.select(
        *carried,
        F.col("v")["MonitoredVehicleJourney"]["FramedVehicleJourneyRef"]["DatedVehicleJourneyRef"]
        .alias("journey_ref"),
        F.col("v")["MonitoringRef"]["value"].alias("stop_ref"),
        call["StopPointName"].alias("names"),
        call["DestinationDisplay"].alias("headsigns"),
        "ingest_ts",
        call["AimedDepartureTime"].alias("aimed"),
        call["ExpectedDepartureTime"].alias("expected"),
        call["ExpectedArrivalTime"].alias("expected_arrival"),
        *([F.col("v")["MonitoredVehicleJourney"]["LineRef"]["value"].alias("line_ref"),
           call["AimedArrivalTime"].alias("aimed_arrival")] if details else []),
    )
    labelled = (picked
                .withColumn("names", F.explode("names"))
                .withColumn("headsigns", F.explode("headsigns")))
    typed = labelled.select(
        *carried,
        "journey_ref", "stop_ref",
        F.col("names")["value"].alias("stop_name"),
        F.col("headsigns")["value"].alias("destination"),
        "ingest_ts",
        iso_to_epoch("aimed").alias("aimed_departure_s"),
        iso_to_epoch("expected").alias("expected_departure_s"),
        iso_to_epoch("expected_arrival").alias("expected_arrival_s"),
        *(["line_ref", iso_to_epoch("aimed_arrival").alias("aimed_arrival_s")] if details else []),
    )
    return typed.withColumn(
        "delay_s", departure_delay("expected_departure_s", "aimed_departure_s")
    ).select(*carry, *VISIT_COLUMNS, *(["line_ref", "aimed_arrival_s"] if details else []))


def flatten_visits(messages: DataFrame, carry: tuple[str, ...] = (), details: bool = False) -> DataFrame:
    """Decoded messages ``(value string, ingest_ts)`` -> typed visits.

    Columns: journey_ref, stop_ref, stop_name, destination, ingest_ts,
    aimed_departure_s, expected_departure_s, expected_arrival_s, delay_s
    (after any ``carry`` columns), then line_ref and aimed_arrival_s with ``details``. The message is
    parsed inside the first ``explode``; repeated records give repeated rows. Works
    on streams, too.
    """
    responses = messages.select(*carry, F.explode(parse_envelopes(messages, DETAILED_RESPONSE if details else RESPONSE))
                                .alias("response"), "ingest_ts")
    return responses_to_visits(responses, carry=carry, details=details)


def flatten_responses(bodies: DataFrame, body: str = "body", ingest_ts: str = "ingest_ts") -> DataFrame:
    """Single-stop response bodies -> typed visits, each body read as one envelope element."""
    return responses_to_visits(bodies, parse_body(body), ingest_ts)


def _visit_count_per_response(response: Column) -> Column:
    """Visits a response yields, counting label pairs, without exploding anything."""
    deliveries = _deliveries(response)

    def per_visit(v: Column) -> Column:
        call = v["MonitoredVehicleJourney"]["MonitoredCall"]
        return (F.coalesce(F.array_size(call["StopPointName"]), F.lit(0))
                * F.coalesce(F.array_size(call["DestinationDisplay"]), F.lit(0)))

    def per_delivery(d: Column) -> Column:
        return F.coalesce(F.aggregate(d["MonitoredStopVisit"], F.lit(0),
                                      lambda acc, v: acc + per_visit(v)), F.lit(0))

    return F.coalesce(F.aggregate(deliveries, F.lit(0),
                                  lambda acc, d: acc + per_delivery(d)), F.lit(0))


def _visit_count(responses: Column) -> Column:
    """Visits in all responses of a message."""
    return F.coalesce(F.aggregate(responses, F.lit(0), lambda acc, r: acc + _visit_count_per_response(r)), F.lit(0))


def has_visits(text: Column | str = "value") -> Column:
    """True when flattening the message gives at least one visit."""
    return with_envelope(text, lambda is_object, responses: _visit_count(responses) > 0)


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Records that yield no visit, with the first reason that applies.

    Input: decoded messages with ``partition, offset, value, ingest_ts``.
    Reasons, in order: ``null_value``, ``malformed`` (not a JSON object),
    ``no_data`` (no or empty ``data`` array), ``no_visits``. Computed per record
    with higher-order functions, so it is a map-only stage like the flattening.
    """
    def reason_of(is_object: Column, responses: Column) -> Column:
        return (F.when(F.col("value").isNull(), F.lit("null_value"))
                .when(~is_object, F.lit("malformed"))
                .when(F.coalesce(F.array_size(responses), F.lit(0)) == 0, F.lit("no_data"))
                .when(_visit_count(responses) == 0, F.lit("no_visits")))

    reasons = messages.select("partition", "offset", "ingest_ts", with_envelope("value", reason_of).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def feed_responses(messages: DataFrame) -> DataFrame:
    """One row per response inside each envelope, with its shape.

    Columns: partition, offset, ingest_ts, response_index (0-based position in
    ``data``), is_fault (no ``Siri.ServiceDelivery`` object), response_timestamp,
    delivery_count, visit_count (MonitoredStopVisit elements over all deliveries).
    """
    exploded = messages.select(
        "partition", "offset", "ingest_ts",
        F.posexplode(parse_envelopes(messages)).alias("response_index", "r"))
    delivery = F.col("r")["Siri"]["ServiceDelivery"]
    deliveries = delivery["StopMonitoringDelivery"]
    return exploded.select(
        "partition", "offset", "ingest_ts",
        F.col("response_index").cast("int").alias("response_index"),
        delivery.isNull().alias("is_fault"),
        delivery["ResponseTimestamp"].alias("response_timestamp"),
        F.coalesce(F.array_size(deliveries), F.lit(0)).cast("int").alias("delivery_count"),
        F.coalesce(F.aggregate(deliveries, F.lit(0),
                               lambda acc, d: acc + F.coalesce(F.array_size(d["MonitoredStopVisit"]), F.lit(0))),
                   F.lit(0)).cast("int").alias("visit_count"),
    )
