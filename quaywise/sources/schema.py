"""Fixed schemas of the stop-monitoring feed and of the tables the jobs read.

The feed is parsed against a schema holding only the leaves the analysis uses.
Spark prunes unused top-level fields of ``from_json`` but not nested ones, so a
narrow schema keeps parsing cheap on ~600 kB messages; fields a message lacks
come back NULL and fields the schema lacks are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_LABEL = T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))

MONITORED_CALL = [
    T.StructField("StopPointName", _LABEL),
    T.StructField("DestinationDisplay", _LABEL),
    T.StructField("AimedDepartureTime", T.StringType()),
    T.StructField("ExpectedDepartureTime", T.StringType()),
    T.StructField("ExpectedArrivalTime", T.StringType()),
]

_VALUE = T.StructType([T.StructField("value", T.StringType())])


def response_schema(journey_fields: tuple[T.StructField, ...] = (), call_fields: tuple[T.StructField, ...] = ()) -> T.StructType:
    """Schema of one stop-monitoring response, with further fields of ``MonitoredVehicleJourney`` and its call if given."""
    visit = T.StructType([
        T.StructField("MonitoringRef", _VALUE),
        T.StructField("MonitoredVehicleJourney", T.StructType([
            T.StructField("FramedVehicleJourneyRef", T.StructType([
                T.StructField("DatedVehicleJourneyRef", T.StringType()),
            ])),
            T.StructField("MonitoredCall", T.StructType([*MONITORED_CALL, *call_fields])),
            *journey_fields,
        ])),
    ])
    delivery = T.StructType([T.StructField("MonitoredStopVisit", T.ArrayType(visit))])
    return T.StructType([
        T.StructField("Siri", T.StructType([
            T.StructField("ServiceDelivery", T.StructType([
                T.StructField("ResponseTimestamp", T.StringType()),
                T.StructField("StopMonitoringDelivery", T.ArrayType(delivery)),
            ])),
        ])),
    ])


# One SIRI StopMonitoring response: one element of an envelope's ``data`` array,
# or the body of one single-stop HTTP poll.
RESPONSE = response_schema()
DETAILED_RESPONSE = response_schema((T.StructField("LineRef", _VALUE),), (T.StructField("AimedArrivalTime", T.StringType()),))

# Raw Kafka records, as the Kafka source delivers them.
FEED_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

VISIT_COLUMNS = [
    "journey_ref", "stop_ref", "stop_name", "destination", "ingest_ts",
    "aimed_departure_s", "expected_departure_s", "expected_arrival_s", "delay_s",
]

VISITS = T.StructType([
    T.StructField("journey_ref", T.StringType()),
    T.StructField("stop_ref", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("aimed_departure_s", T.LongType()),
    T.StructField("expected_departure_s", T.LongType()),
    T.StructField("expected_arrival_s", T.LongType()),
    T.StructField("delay_s", T.LongType()),
])

HOURLY_KEYS = ["journey_ref", "stop_ref", "stop_name", "destination"]
HOURLY_COLUMNS = ["window_start", "window_end", *HOURLY_KEYS, "delay_s"]

HOURLY_DELAYS = T.StructType([
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("journey_ref", T.StringType()),
    T.StructField("stop_ref", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("delay_s", T.LongType()),
])

PASSAGE_KEYS = ["journey_ref", "stop_name", "destination"]
PASSAGE_COLUMNS = [*PASSAGE_KEYS, "expected_departure_s", "expected_arrival_s"]

PASSAGES = T.StructType([
    T.StructField("journey_ref", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("expected_departure_s", T.LongType()),
    T.StructField("expected_arrival_s", T.LongType()),
])

HISTORY = T.StructType([
    T.StructField("journey_ref", T.StringType()),
    T.StructField("stop_ref", T.StringType()),
    T.StructField("valid_from_s", T.LongType()),
    T.StructField("valid_to_s", T.LongType()),
    T.StructField("expected_departure_s", T.LongType()),
    T.StructField("sweeps", T.LongType()),
])

DELAY_SUMMARIES = T.StructType([
    T.StructField("stop_name", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("delays", T.LongType()),
    T.StructField("summary", T.BinaryType()),
])

POSITION_COLUMNS = [
    "journey_ref", "from_stop", "destination", "expected_departure_s", "as_of_s",
    "to_stop", "next_destination", "expected_arrival_s", "progress_pct",
]


def schema_from_sample(spark: SparkSession, path: str) -> T.StructType:
    """Schema inferred once from a multi-line JSON sample message, to parse a stream with.

    Fields the sample lacks are skipped by the parser and fields a message lacks
    come back NULL. The narrow ``RESPONSE`` above is the default because it keeps
    parsing to the leaves the analysis reads.
    """
    return spark.read.json(path, multiLine=True).schema
