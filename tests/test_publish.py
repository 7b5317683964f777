import tempfile
import uuid

from quaywise.operators.delays import compact_changelog
from quaywise.plans.publish import create_compacted_table, merge_into_compacted
from quaywise.sources.schema import HOURLY_DELAYS

SCHEMA = "batch_id long, window_start string, window_end string, journey_ref string, stop_ref string, " \
         "stop_name string, destination string, delay_s long"
# Made-up changelog rows: (batch, hour, end, journey, stop id, name, headsign, delay).
ROWS = [(1, "h1", "e1", "J", "S", "N", "D", None), (1, "h2", "e2", "J", "S", "N", "D", 4),
        (2, "h2", "e2", "J", "S", "N", "D", 9), (2, "h2", "e2", None, "S", "N", "D", None),
        (3, "h3", "e3", "K", None, "N", "D", -2), (3, "h2", "e2", "J", "S", "N", "D", 1)]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_is_an_idempotent_upsert(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    table = f"merge_test_{uuid.uuid4().hex[:8]}"
    create_compacted_table(spark, table, tempfile.mkdtemp(prefix="quaywise-merge-") + "/t")
    merge_into_compacted(spark, log.where("batch_id = 1"), table)
    merge_into_compacted(spark, log.where("batch_id = 3"), table)
    merge_into_compacted(spark, log.where("batch_id >= 2"), table)
    merge_into_compacted(spark, log.where("batch_id = 1"), table)
    got = spark.table(table).select(*[f.name for f in HOURLY_DELAYS.fields])
    assert _sorted(got) == _sorted(compact_changelog(log))
    assert got.count() == 4
