import datetime as dt
import tempfile

import pyarrow.parquet as pq
from quaywise.sources.feed import write_messages
from quaywise.sources.schema import PASSAGES

# Made-up names exercising delimiters, quotes, accents, dashes, blanks and NULLs.
ROWS = [("J1", "GARE DE L'ÉTANG, NORD", 'SAY "HI"', 1, None),
        ("J2", "", "  PADDED  ", None, 2),
        (None, "LA FERTÉ – SUD", "BACK\\SLASH", 3, 4),
        ("J4", "MULTI\nLINE", None, 5, 6),
        ("J5", "CARRIAGE\rRETURN, \r\n", "\\N", 7, 8),
        ("J6", "\\\\n\\\n\\r\r\\", '\\"', 9, 10),
        ("\\", "\n", "\r", 11, 12)]


def test_published_tables_equal_their_queries(spark, odd):
    from quaywise.plans import feed, publish

    for published, query in [(publish.publish_delay_table(spark, odd), feed.hourly_max_delay(spark, odd)),
                             (publish.publish_passage_table(spark, odd), feed.passage_times(spark, odd))]:
        assert published.columns == query.columns
        assert published.exceptAll(query).count() == 0 and query.exceptAll(published).count() == 0


def test_flatten_job_rerun_replaces_the_table(spark, odd):
    from quaywise.plans import feed, publish

    tables = {"visits_table": "feed_visits", "quarantine_table": "feed_quarantine"}
    publish.flatten_feed_job(spark, odd, **tables)
    again = publish.flatten_feed_job(spark, odd, **tables)
    visits = feed.visits(spark, odd)
    assert again.exceptAll(visits).count() == 0 and visits.exceptAll(again).count() == 0
    reasons = {r.reason for r in spark.table("feed_quarantine").collect()}
    assert reasons and reasons <= {"null_value", "malformed", "no_data", "no_visits"}


def test_parquet_layout_round_trip(spark, odd):
    from quaywise.plans import feed, publish
    from quaywise.sources.schema import PASSAGES

    passages = feed.passage_times(spark, odd)
    back = publish.publish_table(spark, passages, "passages_parquet_test", PASSAGES, "test", layout="parquet")
    assert back.exceptAll(passages).count() == 0 and passages.exceptAll(back).count() == 0


def test_messages_keep_their_columns_in_a_folder_topic(spark, tmp_path):
    headers = [("sweep_id", bytearray(b"7"))]
    now = dt.datetime(2026, 3, 9, 8, tzinfo=dt.timezone.utc)
    out = spark.createDataFrame([("{}", now, headers)], "value string, timestamp timestamp, "
                                "headers array<struct<key:string,value:binary>>")
    write_messages(out, f"{tmp_path}/topic", "stops")
    back = spark.read.parquet(f"{tmp_path}/topic")
    assert back.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"]
    row = back.first()
    assert (row.key, bytes(row.value), row.topic, row.timestampType) == (None, b"{}", "stops", 0)
    assert [(h["key"], bytes(h["value"])) for h in row.headers] == [("sweep_id", b"7")]


def test_published_records_are_read_in_short_runs(spark, tmp_path):
    out = spark.range(0, 300, 1, 1).selectExpr(
        "cast(id as string) AS value", "timestamp_seconds(id) AS timestamp",
        "CAST(NULL AS array<struct<key:string,value:binary>>) AS headers")
    write_messages(out, f"{tmp_path}/topic", "stops")
    parts = [pq.ParquetFile(path).metadata for path in tmp_path.glob("topic/*.parquet")]
    assert [part.row_group(i).num_rows for part in parts for i in range(part.num_row_groups)] == [128, 128, 44]
    assert {r.value.decode() for r in spark.read.parquet(f"{tmp_path}/topic").collect()} == {str(n) for n in range(300)}
