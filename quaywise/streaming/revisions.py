"""A stream of revised departure predictions, for displays that only want to hear what changed.

The state of a call is two numbers: when its last prediction was made and what it said. It is
kept by the executors that own the call's key and dropped once the feed is two hours past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quaywise.operators.flatten import flatten_visits
from quaywise.streaming.jobs import PASSAGE_TRIGGER

FORGET_S = 7200
REVISIONS = ("partition int, offset bigint, journey_ref string, stop_ref string, sweep_s bigint, "
             "previous_departure_s bigint, expected_departure_s bigint")


def revise(key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes among one call's new predictions; forgets the call when its time is up."""
    if state.hasTimedOut:
        state.remove()
        return
    said = (pd.concat(batches).groupby(["offset", "partition"], sort=True)
            .agg(sweep_s=("sweep_s", "first"), departure=("expected_departure_s", "max")).reset_index())
    at, last = state.get if state.exists else (None, None)
    changes = []
    for row in said.itertuples():
        if at is not None and row.sweep_s <= at:
            continue
        if row.departure != last:
            changes.append((row.partition, row.offset, *key, row.sweep_s, last, row.departure))
        at, last = int(row.sweep_s), int(row.departure)
    state.update((at, last))
    state.setTimeoutTimestamp(max(at * 1000, state.getCurrentWatermarkMs()) + 1000)
    if changes:
        frame = pd.DataFrame(changes, columns=["partition", "offset", "journey_ref", "stop_ref", "sweep_s",
                                               "previous_departure_s", "expected_departure_s"])
        yield frame.astype({"previous_departure_s": "Int64"})


def prediction_revisions(messages: DataFrame, forget_s: int = FORGET_S) -> DataFrame:
    """One row each time a call's predicted departure changes, its first prediction included.

    ``messages`` is a stream of decoded messages with ``partition`` and ``offset``. A call's
    prediction in a record is the greatest one there. Records of a micro-batch are taken in
    order of offset, then partition; a prediction no newer than the last one taken is ignored, so
    late and repeated records undo nothing. A call is forgotten ``forget_s`` after its last
    prediction, and records that land later than that behind the newest one are left out.
    """
    visits = (flatten_visits(messages, carry=("partition", "offset")).withWatermark("ingest_ts", f"{int(forget_s)} seconds")
              .where("journey_ref is not null and stop_ref is not null and expected_departure_s is not null")
              .select("partition", "offset", "journey_ref", "stop_ref", "ingest_ts",
                      F.unix_seconds("ingest_ts").alias("sweep_s"), "expected_departure_s"))
    return visits.groupBy("journey_ref", "stop_ref").applyInPandasWithState(
        revise, REVISIONS, "at bigint, departure bigint", "append", GroupStateTimeout.EventTimeTimeout)


def start_prediction_revisions(messages: DataFrame, path: str, checkpoint: str,
                               trigger: dict = PASSAGE_TRIGGER) -> StreamingQuery:
    """Append the revisions to Parquet files in ``path``.

    The file sink's log and the checkpoint together make a restart neither lose nor repeat a change.
    """
    return (prediction_revisions(messages).writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
