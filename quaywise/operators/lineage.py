"""Cutting lineage where one result feeds several branches of a plan.

A DataFrame used by two branches is computed twice unless Spark can reuse an
identical exchange, which column pruning often prevents. When the shared input
is small but expensive (an aggregate over the whole parsed feed), it is written
once to the shared checkpoint folder and read back by every branch. A reliable
checkpoint survives the loss of an executor; nothing is kept on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaywise.session import shared_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the written copy."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
