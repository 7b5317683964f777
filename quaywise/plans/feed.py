"""Batch queries over the Kafka feed records of a tables folder.

Every query reads the whole ``feed_records`` table; filters and column pruning
reach the Parquet scan, and the JSON is parsed in a single map-only stage before
the first (partially aggregated) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywise.operators import delays, flatten, journeys, lateness, positions, reports, schema_inference
from quaywise.operators.lineage import materialize
from quaywise.operators.watch import restrict_to_stops
from quaywise.sources import tables
from quaywise.sources.feed import decode_messages

# Defaults of the reports: the hour used to order stations and the position instant.
DEFAULT_SORT_HOUR = "2026-03-09 08:00:00"
DEFAULT_AS_OF_S = 1773043200  # 2026-03-09 08:00:00 UTC


def messages(spark: SparkSession, tables_dir: str, keep_position: bool = False) -> DataFrame:
    """Decoded feed messages ``(value, ingest_ts)``, optionally with partition and offset."""
    return decode_messages(tables.feed_records(spark, tables_dir), keep_position=keep_position)


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visits of every feed record."""
    return flatten.flatten_visits(messages(spark, tables_dir))


def watched_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits at stops on the watch list only."""
    return restrict_to_stops(visits(spark, tables_dir), tables.watch_stops(spark, tables_dir))


def flatten_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per journey, stop and label pair seen in a message, with departure delay."""
    return visits(spark, tables_dir)


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scalar field path seen in the feed and its JSON type."""
    return schema_inference.infer_feed_schema(tables.feed_records(spark, tables_dir))


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop response inside the envelopes, with its shape."""
    return flatten.feed_responses(messages(spark, tables_dir, keep_position=True))


def quarantine_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records that yield no visit, with the reason."""
    return flatten.quarantine_records(messages(spark, tables_dir, keep_position=True))


def hourly_max_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst delay per ingest hour, journey, stop id, stop name and headsign."""
    return delays.hourly_max_delay(visits(spark, tables_dir))


def passage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest predicted departure and arrival per journey, stop name and headsign."""
    return positions.passage_times(visits(spark, tables_dir))


def feed_station_hour_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the hourly worst delays per station name and hour, from raw records."""
    return reports.avg_delay_by_station_hour(hourly_max_delay(spark, tables_dir))


def delay_board(spark: SparkSession, tables_dir: str, sort_hour: str = DEFAULT_SORT_HOUR,
                hours: list[str] | None = None) -> DataFrame:
    """Station-by-hour delay report, stations ranked by their mean delay in ``sort_hour``."""
    hourly = delays.filter_hours(hourly_max_delay(spark, tables_dir), hours)
    cells = reports.avg_delay_by_station_hour(hourly)
    return reports.order_stations_by_hour(cells, sort_hour)


def watched_delay_board(spark: SparkSession, tables_dir: str, sort_hour: str = DEFAULT_SORT_HOUR,
                        hours: list[str] | None = None) -> DataFrame:
    """The delay board restricted to stops on the watch list."""
    hourly = delays.filter_hours(delays.hourly_max_delay(watched_visits(spark, tables_dir)), hours)
    return reports.order_stations_by_hour(reports.avg_delay_by_station_hour(hourly), sort_hour)


def train_positions(spark: SparkSession, tables_dir: str, as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Each running train's current leg and share of it elapsed, from raw records.

    The passages are aggregated once and checkpointed, so the feed is parsed once
    although both as-of lookups read them.
    """
    return positions.positions_at(materialize(passage_times(spark, tables_dir)), [as_of_s])


def watched_train_positions(spark: SparkSession, tables_dir: str,
                            as_of_s: int = DEFAULT_AS_OF_S) -> DataFrame:
    """Train positions using only predictions seen at watched stops."""
    passages = materialize(positions.passage_times(watched_visits(spark, tables_dir)))
    return positions.positions_at(passages, [as_of_s])


def late_dropped_visits(spark: SparkSession, tables_dir: str, delay_s: int = 10) -> DataFrame:
    """Visits an update-mode delay stream replaying the records one per batch would drop."""
    return lateness.late_dropped_visits(messages(spark, tables_dir, keep_position=True), delay_s)


def watched_hourly_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst delay per ingest hour and key, at watched stops only."""
    return delays.hourly_max_delay(watched_visits(spark, tables_dir))


def prediction_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each journey's predicted departure at each stop moved across polls."""
    return positions.prediction_spread(visits(spark, tables_dir))


def delay_along_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay gained or recovered on each leg of each journey, stops in timetable order."""
    return journeys.delay_along_journey(visits(spark, tables_dir))


def station_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosstab of mean worst delay: stations and days as rows, hours of the day as columns."""
    return reports.station_hour_matrix(feed_station_hour_delays(spark, tables_dir))


def prediction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of visits with a predicted departure, per stop name and ingest hour."""
    return delays.prediction_coverage(visits(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their
# names. It parses the JSON with DuckDB's own functions, independently of Spark,
# and states what the queries above return.

ISO_EPOCH_SQL = r"""CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})$')
  THEN CAST(epoch(try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT)
     - CASE WHEN {t} LIKE '%Z' THEN 0
            ELSE (CASE WHEN substr({t}, -6, 1) = '+' THEN 1 ELSE -1 END)
                 * (CAST(substr({t}, -5, 2) AS INTEGER) * 3600 + CAST(substr({t}, -2, 2) AS INTEGER) * 60) END
END"""

def response_visits_sql(carry: str = "") -> str:
    """CTEs from ``resp(ingest_ts, r)`` to ``visits``; ``carry`` lists extra leading columns ("a, b, ")."""
    return f"""
dl AS (
  SELECT {carry}ingest_ts, unnest(json_extract(r, '$.Siri.ServiceDelivery.StopMonitoringDelivery[*]')) AS d
  FROM resp WHERE json_type(r, '$.Siri.ServiceDelivery') = 'OBJECT'
), vis AS (
  SELECT {carry}ingest_ts, unnest(json_extract(d, '$.MonitoredStopVisit[*]')) AS vv FROM dl
), picked AS (
  SELECT {carry}ingest_ts,
    json_extract_string(vv, '$.MonitoredVehicleJourney.FramedVehicleJourneyRef.DatedVehicleJourneyRef') AS journey_ref,
    json_extract_string(vv, '$.MonitoringRef.value') AS stop_ref,
    json_extract(vv, '$.MonitoredVehicleJourney.MonitoredCall.StopPointName[*]') AS names,
    json_extract(vv, '$.MonitoredVehicleJourney.MonitoredCall.DestinationDisplay[*]') AS heads,
    json_extract_string(vv, '$.MonitoredVehicleJourney.MonitoredCall.AimedDepartureTime') AS a,
    json_extract_string(vv, '$.MonitoredVehicleJourney.MonitoredCall.ExpectedDepartureTime') AS e,
    json_extract_string(vv, '$.MonitoredVehicleJourney.MonitoredCall.ExpectedArrivalTime') AS ea
  FROM vis
), n1 AS (SELECT * EXCLUDE (names), unnest(names) AS n FROM picked),
n2 AS (SELECT * EXCLUDE (heads), unnest(heads) AS h FROM n1),
typed AS (
  SELECT {carry}journey_ref, stop_ref, json_extract_string(n, '$.value') AS stop_name,
         json_extract_string(h, '$.value') AS destination, ingest_ts,
         {ISO_EPOCH_SQL.format(t="a")} AS aimed_departure_s,
         {ISO_EPOCH_SQL.format(t="e")} AS expected_departure_s,
         {ISO_EPOCH_SQL.format(t="ea")} AS expected_arrival_s
  FROM n2
), visits AS (
  SELECT *, expected_departure_s - aimed_departure_s AS delay_s FROM typed
)"""


RESPONSE_VISITS_SQL = response_visits_sql()

FEED_VISITS_CTE = """
WITH rec AS (
  SELECT "timestamp" AS ingest_ts, decode(value) AS v FROM feed_records WHERE value IS NOT NULL
), obj AS (
  SELECT ingest_ts, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v::JSON END END AS j
  FROM rec
), resp AS (
  SELECT ingest_ts, unnest(json_extract(j, '$.data[*]')) AS r FROM obj WHERE json_type(j, '$.data') = 'ARRAY'
), """ + RESPONSE_VISITS_SQL

KEYED_FEED_VISITS_CTE = """
WITH rec AS (
  SELECT "partition" AS part, "offset" AS off, "timestamp" AS ingest_ts, decode(value) AS v FROM feed_records
  WHERE value IS NOT NULL
), obj AS (
  SELECT part, off, ingest_ts,
         CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v::JSON END END AS j
  FROM rec
), resp AS (
  SELECT part, off, ingest_ts, unnest(json_extract(j, '$.data[*]')) AS r FROM obj
  WHERE json_type(j, '$.data') = 'ARRAY'
), """ + response_visits_sql("part, off, ")

HOUR_START_SQL = "make_timestamp(CAST(floor(epoch(ingest_ts) / 3600) * 3600 AS BIGINT) * 1000000)"

HOURLY_FROM_VISITS_SQL = f"""
SELECT strftime({HOUR_START_SQL}, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime({HOUR_START_SQL} + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end,
       journey_ref, stop_ref, stop_name, destination, max(delay_s) AS delay_s
FROM visits GROUP BY ALL"""

PASSAGES_FROM_VISITS_SQL = """
SELECT journey_ref, stop_name, destination, max(expected_departure_s) AS expected_departure_s,
       max(expected_arrival_s) AS expected_arrival_s
FROM visits GROUP BY ALL"""

FLATTEN_VISITS_SQL = FEED_VISITS_CTE + """
SELECT journey_ref, stop_ref, stop_name, destination, ingest_ts, aimed_departure_s,
       expected_departure_s, expected_arrival_s, delay_s FROM visits"""

WATCHED_VISITS_SQL = FLATTEN_VISITS_SQL + """
WHERE stop_ref IN (SELECT stop_ref FROM watch_stops)"""

HOURLY_MAX_DELAY_SQL = FEED_VISITS_CTE + HOURLY_FROM_VISITS_SQL

PASSAGE_TIMES_SQL = FEED_VISITS_CTE + PASSAGES_FROM_VISITS_SQL

WATCHED_HOURLY_DELAYS_SQL = FEED_VISITS_CTE + HOURLY_FROM_VISITS_SQL.replace(
    "FROM visits", "FROM visits WHERE stop_ref IN (SELECT stop_ref FROM watch_stops)")

PREDICTION_COVERAGE_SQL = FEED_VISITS_CTE + f"""
SELECT stop_name, strftime({HOUR_START_SQL}, '%Y-%m-%d %H:%M:%S') AS window_start, count(*) AS visits,
       count(expected_departure_s) AS predicted,
       CAST(count(expected_departure_s) AS DOUBLE) / count(*) AS coverage
FROM visits GROUP BY ALL"""

FEED_STATION_HOUR_DELAYS_SQL = FEED_VISITS_CTE + f""", hourly AS ({HOURLY_FROM_VISITS_SQL})
SELECT stop_name, window_start, avg(delay_s) AS avg_delay FROM hourly GROUP BY ALL"""


def _ranked_board_sql(visits_filter: str, sort_hour: str) -> str:
    return FEED_VISITS_CTE + f""", kept AS (SELECT * FROM visits {visits_filter}),
hourly AS ({HOURLY_FROM_VISITS_SQL.replace('FROM visits', 'FROM kept')}),
cells AS (SELECT stop_name, window_start, avg(delay_s) AS avg_delay FROM hourly GROUP BY ALL),
keyed AS (SELECT stop_name, max(CASE WHEN window_start = '{sort_hour}' THEN avg_delay END) AS k
          FROM cells GROUP BY stop_name),
ranked AS (SELECT stop_name, row_number() OVER (ORDER BY k DESC NULLS LAST, stop_name ASC NULLS LAST) AS r
           FROM keyed)
SELECT c.stop_name, c.window_start, c.avg_delay, CAST(r.r AS INTEGER) AS station_rank
FROM cells c JOIN ranked r ON c.stop_name IS NOT DISTINCT FROM r.stop_name"""


DELAY_BOARD_SQL = _ranked_board_sql("", DEFAULT_SORT_HOUR)

WATCHED_DELAY_BOARD_SQL = _ranked_board_sql("WHERE stop_ref IN (SELECT stop_ref FROM watch_stops)",
                                            DEFAULT_SORT_HOUR)


def positions_from_passages_sql(passages_cte: str, as_of_s: int) -> str:
    """Positions at ``as_of_s`` given a SQL prefix that defines a ``passages`` relation."""
    return passages_cte + f""",
prev AS (
  SELECT * FROM passages WHERE journey_ref IS NOT NULL AND expected_departure_s < {as_of_s}
  QUALIFY expected_departure_s = max(expected_departure_s) OVER (PARTITION BY journey_ref)
), nxt AS (
  SELECT * FROM passages WHERE journey_ref IS NOT NULL AND expected_arrival_s > {as_of_s}
  QUALIFY expected_arrival_s = min(expected_arrival_s) OVER (PARTITION BY journey_ref)
)
SELECT prev.journey_ref, prev.stop_name AS from_stop, prev.destination, prev.expected_departure_s,
       CAST({as_of_s} AS BIGINT) AS as_of_s, nxt.stop_name AS to_stop, nxt.destination AS next_destination,
       nxt.expected_arrival_s,
       CAST(100 * ({as_of_s} - prev.expected_departure_s) AS DOUBLE)
         / CAST(nxt.expected_arrival_s - prev.expected_departure_s AS DOUBLE) AS progress_pct
FROM prev JOIN nxt USING (journey_ref)"""


TRAIN_POSITIONS_SQL = positions_from_passages_sql(
    FEED_VISITS_CTE + f", passages AS ({PASSAGES_FROM_VISITS_SQL})", DEFAULT_AS_OF_S)

WATCHED_TRAIN_POSITIONS_SQL = positions_from_passages_sql(
    FEED_VISITS_CTE + ", passages AS ("
    + PASSAGES_FROM_VISITS_SQL.replace(
        "FROM visits", "FROM visits WHERE stop_ref IN (SELECT stop_ref FROM watch_stops)") + ")",
    DEFAULT_AS_OF_S)

FEED_RESPONSES_SQL = """
WITH rec AS (
  SELECT "partition", "offset", "timestamp" AS ingest_ts, decode(value) AS v FROM feed_records
  WHERE value IS NOT NULL
), obj AS (
  SELECT "partition", "offset", ingest_ts,
         CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v::JSON END END AS j
  FROM rec
), resp AS (
  SELECT "partition", "offset", ingest_ts, unnest(json_extract(j, '$.data[*]')) AS r,
         generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS response_index
  FROM obj WHERE json_type(j, '$.data') = 'ARRAY'
)
SELECT "partition", "offset", ingest_ts, CAST(response_index AS INTEGER) AS response_index,
       coalesce(json_type(r, '$.Siri.ServiceDelivery') <> 'OBJECT', true) AS is_fault,
       json_extract_string(r, '$.Siri.ServiceDelivery.ResponseTimestamp') AS response_timestamp,
       CAST(len(json_extract(r, '$.Siri.ServiceDelivery.StopMonitoringDelivery[*]')) AS INTEGER) AS delivery_count,
       CAST(coalesce(len(json_extract(r, '$.Siri.ServiceDelivery.StopMonitoringDelivery[*].MonitoredStopVisit[*]')), 0)
            AS INTEGER) AS visit_count
FROM resp"""

QUARANTINE_FEED_RECORDS_SQL = KEYED_FEED_VISITS_CTE + """
SELECT f."partition", f."offset", f."timestamp" AS ingest_ts,
       CASE WHEN f.value IS NULL THEN 'null_value'
            WHEN o.j IS NULL THEN 'malformed'
            WHEN coalesce(json_type(o.j, '$.data'), '') <> 'ARRAY' THEN 'no_data'
            WHEN json_array_length(o.j, '$.data') = 0 THEN 'no_data'
            ELSE 'no_visits' END AS reason
FROM feed_records f LEFT JOIN obj o ON o.part = f."partition" AND o.off = f."offset"
WHERE NOT EXISTS (SELECT 1 FROM visits x WHERE x.part = f."partition" AND x.off = f."offset")"""

# Replay of the records one per micro-batch in (offset, partition) order: each
# record's batch id and the watermark its batch runs under, which only visits move.
_REPLAY_MARKS_SQL = """
with_visits AS (SELECT DISTINCT part, off, ingest_ts FROM visits),
marks AS (
  SELECT f."partition" AS part, f."offset" AS off,
         row_number() OVER (ORDER BY f."offset", f."partition") - 1 AS batch_id,
         max(w.ingest_ts) OVER (ORDER BY f."offset", f."partition"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND
           AS watermark_ts
  FROM feed_records f LEFT JOIN with_visits w ON w.part = f."partition" AND w.off = f."offset"
)"""

_HOUR_END_EPOCH_SQL = "floor(epoch(v.ingest_ts) / 3600) * 3600 + 3600"

LATE_DROPPED_VISITS_SQL = KEYED_FEED_VISITS_CTE + "," + _REPLAY_MARKS_SQL + f"""
SELECT v.journey_ref, v.stop_ref, v.stop_name, v.destination, v.ingest_ts, v.aimed_departure_s,
       v.expected_departure_s, v.expected_arrival_s, v.delay_s, m.watermark_ts
FROM visits v JOIN marks m ON v.part = m.part AND v.off = m.off
WHERE {_HOUR_END_EPOCH_SQL} <= epoch(m.watermark_ts)"""

CHANGELOG_DELAY_JOB_SQL = KEYED_FEED_VISITS_CTE + "," + _REPLAY_MARKS_SQL + f""",
kept AS (
  SELECT m.batch_id,
         strftime(make_timestamp(CAST(floor(epoch(v.ingest_ts) / 3600) * 3600 AS BIGINT) * 1000000),
                  '%Y-%m-%d %H:%M:%S') AS window_start,
         strftime(make_timestamp(CAST({_HOUR_END_EPOCH_SQL} AS BIGINT) * 1000000),
                  '%Y-%m-%d %H:%M:%S') AS window_end,
         v.journey_ref, v.stop_ref, v.stop_name, v.destination, v.delay_s
  FROM visits v JOIN marks m ON v.part = m.part AND v.off = m.off
  WHERE m.watermark_ts IS NULL OR {_HOUR_END_EPOCH_SQL} > epoch(m.watermark_ts)
), running AS (
  SELECT *, max(delay_s) OVER (PARTITION BY window_start, window_end, journey_ref, stop_ref, stop_name, destination
                               ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
  FROM kept
)
SELECT DISTINCT batch_id, window_start, window_end, journey_ref, stop_ref, stop_name, destination,
       running_max AS delay_s
FROM running"""

UPDATE_MODE_DELAYS_JOB_SQL = f"""
SELECT window_start, window_end, journey_ref, stop_ref, stop_name, destination, delay_s
FROM ({CHANGELOG_DELAY_JOB_SQL}) c"""

# Every scalar path of every JSON-object value, walked with a recursive query.
INFER_FEED_SCHEMA_SQL = """
WITH RECURSIVE docs AS (
  SELECT decode(value)::JSON AS j FROM feed_records
  WHERE value IS NOT NULL
    AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END
), walk(path, node) AS (
  SELECT '', j FROM docs
  UNION ALL
  SELECT c.path, c.child FROM walk w, LATERAL (
    SELECT CASE WHEN w.path = '' THEN k ELSE w.path || '.' || k END AS path,
           json_extract(w.node, '$."' || k || '"') AS child
    FROM unnest(json_keys(w.node)) t(k) WHERE json_type(w.node) = 'OBJECT'
    UNION ALL
    SELECT w.path || '[]' AS path, e AS child
    FROM unnest(json_extract(w.node, '$[*]')) t(e) WHERE json_type(w.node) = 'ARRAY'
  ) c
  WHERE json_type(w.node) IN ('OBJECT', 'ARRAY')
), leaves AS (
  SELECT path AS field_path,
         CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'DOUBLE' THEN 'double' WHEN 'NULL' THEN NULL ELSE 'long' END AS kind
  FROM walk WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
)
SELECT field_path,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN count(DISTINCT kind) = 2 AND min(kind) = 'double' AND max(kind) = 'long' THEN 'double'
            ELSE 'string' END AS json_type
FROM leaves GROUP BY field_path
"""

DELAY_ALONG_JOURNEY_SQL = FEED_VISITS_CTE + """, stops AS (
  SELECT journey_ref, stop_ref, min(stop_name) AS stop_name, min(aimed_departure_s) AS aimed_departure_s,
         max(delay_s) AS delay_s
  FROM visits WHERE journey_ref IS NOT NULL AND aimed_departure_s IS NOT NULL GROUP BY journey_ref, stop_ref
), ordered AS (
  SELECT *, lead(stop_name) OVER w AS to_stop, lead(aimed_departure_s) OVER w AS to_aimed,
         lead(delay_s) OVER w AS to_delay, row_number() OVER w AS n, count(*) OVER (PARTITION BY journey_ref) AS c
  FROM stops
  WINDOW w AS (PARTITION BY journey_ref ORDER BY aimed_departure_s, stop_ref NULLS LAST)
)
SELECT journey_ref, stop_name AS from_stop, to_stop, aimed_departure_s AS from_aimed_departure_s,
       to_aimed AS to_aimed_departure_s, delay_s AS from_delay_s, to_delay AS to_delay_s,
       to_delay - delay_s AS delay_change_s
FROM ordered WHERE n < c"""

PREDICTION_SPREAD_SQL = FEED_VISITS_CTE + """
SELECT journey_ref, stop_name, destination, count(*) AS observations,
       count(DISTINCT expected_departure_s) AS predictions,
       min(expected_departure_s) AS earliest_departure_s, max(expected_departure_s) AS latest_departure_s,
       max(expected_departure_s) - min(expected_departure_s) AS spread_s
FROM visits GROUP BY ALL"""
