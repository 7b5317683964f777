"""Shards of equal size by histogram sort.

Rows are ordered by a 63-bit key. Shard boundaries are found without sorting: each
round counts the exact bytes below a handful of candidate keys per boundary, over
all partitions, and narrows every boundary's interval to the two candidates around
its target. Once all boundaries are within the tolerance the rows move once.

The key starts with the text's hash, so equal texts are neighbours and share a shard,
and ends with the document's, so that a text with very many copies can still be cut.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.shared import read_documents, saved

COPY_BITS = 23


def text_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """40 bits of the text's hash, then 23 of the document id's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 24), COPY_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(doc_id), 64 - COPY_BITS))


def count_below(key: str, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, as a balanced tree of comparisons."""
    def node(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({key} < {bounds[mid]}L, {node(low, mid)}, {node(mid + 1, high)})"
    return F.expr(node(0, len(bounds)))


def _candidates(low: int, high: int, rows: int, at: float) -> set[int]:
    """Keys to count next between two known ones that have ``rows`` rows between them.

    Hashed keys lie evenly, so the boundary is sought about the share ``at`` of the
    way, closer the more rows there are. A key moves to the edge of a text's copies
    where that stays inside.
    """
    spread = 1 / rows ** 0.5
    shares = [at + step * spread for step in (-2, -1, -0.5, 0, 0.5, 1, 2)] + [0.5]
    inside = {low + int((high - low) * share) for share in shares if 0 < share < 1}
    edges = ((k >> COPY_BITS << COPY_BITS, k) for k in inside if k > low)
    return {edge if edge > low else k for edge, k in edges}


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.005) -> list[int]:
    """The ``shards - 1`` keys that cut ``sizes (key, size)`` into parts of equal size.

    Each boundary ends within ``tolerance`` of a shard's size from its target, or on
    the nearer side of the one row that lies across it.
    """
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    goals = [total * i / shards for i in range(1, shards)]
    below = {0: (0, 0), 1 << 63: (rows, total)}
    while True:
        known = sorted(below)
        sums = [below[k][1] for k in known]
        wanted: set[int] = set()
        for goal in goals:
            at = max(1, bisect_left(sums, goal))
            low, high = known[at - 1], known[at]
            missed = min(abs(sums[at] - goal), abs(sums[at - 1] - goal))
            between = below[high][0] - below[low][0]
            if missed > tolerance * total / shards and between > 1:
                wanted |= _candidates(low, high, between, (goal - sums[at - 1]) / (sums[at] - sums[at - 1]))
        wanted -= below.keys()
        if not wanted:
            return sorted(min(below, key=lambda k: (abs(below[k][1] - goal), k)) for goal in goals)
        bounds = sorted(wanted)
        part = count_below("key", bounds).alias("part")
        counted = {r[0]: r[1:] for r in sizes.groupBy(part).agg(F.count("*"), F.sum("size")).collect()}
        parts = [counted.get(i, (0, 0)) for i in range(len(bounds))]
        below |= zip(bounds, zip(accumulate(n for n, _ in parts), accumulate(size for _, size in parts)))


def into_shards(docs: DataFrame, shards: int, tolerance: float = 0.005, piece_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 8), ``shard`` and ``slot`` (0, 1, ... in each shard).

    A shard's rows are numbered in pieces of about ``piece_bytes`` or less, dealt by hash; each
    piece starts where the one before ends, so no task has to hold or sort a whole shard.

    A NULL text counts as empty; NULL ids and repeated rows are placed like any
    other. An empty table stays empty. Input columns of the added names are replaced.
    """
    sized = docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8, "_key": text_key()})
    sizes = saved(sized.select("_key", "size"), "shard-sizes")
    splitters = find_splitters(sizes.withColumnRenamed("_key", "key"), shards, tolerance)
    pieces = max(16, (sizes.agg(F.sum("size")).first()[0] or 0) // (shards * piece_bytes) + 1)
    place = {"shard": count_below("_key", [min(s, (1 << 63) - 1) for s in splitters]).cast("int"),
             "_piece": F.pmod(F.xxhash64("_key"), F.lit(pieces))}
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumns(place).groupBy("shard", "_piece").agg(F.count("*").alias("_n"))
              .select("shard", "_piece", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    in_piece = Window.partitionBy("shard", "_piece").orderBy("_key", "doc_id")
    return (sized.withColumns(place).withColumn("slot", F.row_number().over(in_piece).cast("long") - 1)
            .join(starts, ["shard", "_piece"]).withColumn("slot", F.col("slot") + F.col("_start"))
            .select(*docs.drop("size", "shard", "slot").columns, "size", "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when the corpus is written as 24 shards of equal bytes."""
    placed = into_shards(read_documents(spark, tables_dir), shards=24)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
