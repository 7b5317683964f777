"""Which visits an update-mode stream would drop as late.

Replaying a topic one record per micro-batch in landing order, the watermark
seen by a record is the greatest ingest time of all earlier visits minus the
allowed delay; an hourly group whose window end is at or before that watermark
is closed, so the record's visits for it are dropped. A record without visits
moves no watermark.

The "greatest earlier time" is a prefix maximum over the landing order
(offset, then partition). It is computed in blocks of offsets so no task ever
holds the whole topic: a per-block maximum (one row per block), a running
maximum over those few block rows, and a running maximum inside each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.operators.delays import HOUR, hour_window
from quaywise.operators.flatten import flatten_visits, has_visits
from quaywise.operators.joins import broadcast_if_small
from quaywise.operators.lineage import materialize
from quaywise.sources.schema import VISIT_COLUMNS

OFFSETS_PER_BLOCK = 1024
# Largest number of late records shipped to every task.
MAX_BROADCAST_RECORDS = 1_000_000


def record_watermarks(records: DataFrame, delay_s: int = 10,
                      offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """``(partition, offset, ingest_ts, watermark_ts)``: each record's watermark under a one-record replay.

    ``records`` are those that hold visits, so only they count. NULL for the first of them.
    """
    rows = (records.select("partition", "offset", "ingest_ts")
            .withColumn("_blk", F.floor(F.col("offset") / offsets_per_block)))
    block_max = rows.groupBy("_blk").agg(F.max("ingest_ts").alias("_bmax"))
    before_block = block_max.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"))
    in_block = Window.partitionBy("_blk").orderBy("offset", "partition").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = F.greatest(F.col("_prior"), F.max("ingest_ts").over(in_block))
    return (rows.join(before_block, "_blk", "left")
            .select("partition", "offset", "ingest_ts",
                    (earlier - F.make_dt_interval(secs=F.lit(delay_s))).alias("watermark_ts")))


def late_records(messages: DataFrame, delay_s: int = 10, duration: str = HOUR) -> DataFrame:
    """``partition, offset, watermark_ts`` of the records whose hour window ends at or before their watermark.

    All visits of a record share its time, so lateness is decided on one narrow row per
    record with visits. The result is marked for broadcast when it is under a bound.
    """
    with_visits = materialize(messages.where(has_visits()).select("partition", "offset", "ingest_ts"))
    late = (record_watermarks(with_visits, delay_s)
            .withColumn("_w", hour_window("ingest_ts", duration))
            .where(F.col("_w")["end"] <= F.col("watermark_ts"))
            .select("partition", "offset", "watermark_ts"))
    return broadcast_if_small(late, MAX_BROADCAST_RECORDS)


def late_dropped_visits(messages: DataFrame, delay_s: int = 10, duration: str = HOUR) -> DataFrame:
    """Visits of late records, with the watermark that closed their hour.

    Input: decoded messages with ``partition, offset, value, ingest_ts``. Only the
    (few) late records are flattened.
    """
    return flatten_visits(messages.join(late_records(messages, delay_s, duration), ["partition", "offset"]),
                          carry=("watermark_ts",)).select(*VISIT_COLUMNS, "watermark_ts")
