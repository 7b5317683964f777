"""Builders of small made-up SIRI stop-monitoring messages for the tests.

All stop ids, journeys, names and times here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json


def visit(journey="J1", stop="S1", names=("STOP A",), heads=("END",), aimed=None, expected=None,
          arrival=None, drop=()):
    call = {"StopPointName": [{"value": n} for n in names] if names is not None else None,
            "DestinationDisplay": [{"value": h} for h in heads] if heads is not None else None,
            "AimedDepartureTime": aimed, "ExpectedDepartureTime": expected, "ExpectedArrivalTime": arrival}
    for key in drop:
        call.pop(key, None)
    call = {k: v for k, v in call.items() if v is not None or k not in ("AimedDepartureTime",
                                                                         "ExpectedDepartureTime",
                                                                         "ExpectedArrivalTime")}
    return {"MonitoringRef": {"value": stop},
            "MonitoredVehicleJourney": {"FramedVehicleJourneyRef": {"DatedVehicleJourneyRef": journey},
                                        "MonitoredCall": call}}


def response(*deliveries, stamp="2026-03-09T08:00:00Z"):
    return {"Siri": {"ServiceDelivery": {"ResponseTimestamp": stamp, "StopMonitoringDelivery": [
        {"Version": "2.0", "Status": "true", "MonitoredStopVisit": list(d)} for d in deliveries]}}}


FAULT = {"fault": {"faultstring": "Access token expired"}}


def envelope(*responses) -> str:
    return json.dumps({"data": list(responses)}, ensure_ascii=False)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def records(spark, rows):
    """rows: (partition, offset, value text or None, ingest time text) -> Kafka-like records."""
    data = [(None if v is None else bytearray(v.encode("utf-8")), "t", p, o, ts(t), 0) for p, o, v, t in rows]
    return spark.createDataFrame(
        data, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
