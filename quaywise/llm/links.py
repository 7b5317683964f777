"""Links between similar rows: block-wise comparison, counting and connected components.

Rows that may be similar share a group. A group's rows are dealt over blocks of a
bounded size and every pair of blocks is compared in one task, so a group may be as
large as it likes. A comparison returns one row per compared row, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm.shared import saved

NO_ID = np.iinfo(np.int64).max


def reach(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column of a link matrix can reach through links."""
    left, right = left.copy(), right.copy()
    rows, columns = linked.any(1), linked.any(0)
    links = linked[np.ix_(rows, columns)]
    if links.size:
        while True:
            up = np.minimum(left[rows], np.where(links, right[columns], NO_ID).min(1))
            down = np.minimum(right[columns], np.where(links, up[:, None], NO_ID).min(0))
            same = (up == left[rows]).all() and (down == right[columns]).all()
            left[rows], right[columns] = up, down
            if same:
                break
    return left, right


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole runs of equal ``cell`` from a stream of batches sorted by it, several to a table."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        cell = table["cell"].to_numpy()
        last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def compare_groups(rows: DataFrame, compare: Callable[[list, list], np.ndarray], block: int = 512) -> DataFrame:
    """Compare all pairs of rows within each group.

    ``rows`` has ``grp long, id long, copies long, payload binary``, each id once per
    group. ``compare`` gets the payloads of two blocks and returns which pairs are
    linked. Result: ``id, reached, links``, one row per id and pair of blocks, where
    ``reached`` is the smallest id it is connected to there and ``links`` counts the
    rows linked to it, each as many times as it has copies.
    """
    sizes = rows.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    cells = (rows.join(sizes, "grp")
             .withColumn("blocks", blocks).withColumn("at", F.pmod(F.xxhash64("id", "grp"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("grp", F.least("at", "other"), F.greatest("at", "other")).alias("cell"),
                     (F.col("at") <= F.col("other")).alias("is_left"), (F.col("at") >= F.col("other")).alias("is_right"),
                     "id", "copies", "payload")
             .repartition("cell").sortWithinPartitions("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _cells(batches):
            cell, ids, copies, is_left, is_right = (
                table[c].to_numpy() for c in ("cell", "id", "copies", "is_left", "is_right"))
            payload = table["payload"]
            edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            found = []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                left, right = start + np.flatnonzero(is_left[start:end]), start + np.flatnonzero(is_right[start:end])
                if not len(left) or not len(right) or end - start == 1:
                    continue
                values = payload.slice(start, end - start).to_pylist()
                linked = compare([values[i - start] for i in left], [values[i - start] for i in right])
                linked &= ids[left][:, None] != ids[right]
                if linked.any():
                    up, down = reach(linked, ids[left], ids[right])
                    found.append((ids[left], up, linked @ copies[right]))
                    if not is_right[left[0]]:
                        found.append((ids[right], down, copies[left] @ linked))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                some = columns[2] > 0
                yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], ["id", "reached", "links"])

    return cells.mapInArrow(run, "id long, reached long, links long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a root or is a root itself."""
    ends = edges.select("id", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("reached").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 or out + into > 1").isEmpty()


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of ``edges (id, reached)``: ``id, component`` with the smallest id.

    Roots, which are the components' smallest ids, have no row. Until every component is
    a star, each node's larger neighbours, then its smaller ones, are linked to its
    smallest neighbour. Each step is a minimum per node and a join, so a node with very
    many neighbours needs no task of its own.
    """
    stars = saved(edges.where("id != reached").select(F.greatest("id", "reached").alias("id"),
                                                      F.least("id", "reached").alias("reached")).distinct(), name)
    while not _is_star_forest(stars):
        both = stars.unionByName(stars.select(F.col("reached").alias("id"), F.col("id").alias("reached")))
        least = both.groupBy("id").agg(F.least("id", F.min("reached")).alias("least"))
        large = both.where("reached > id").join(least, "id").select(
            F.col("reached").alias("id"), F.col("least").alias("reached")).distinct()
        least = large.groupBy("id").agg(F.min("reached").alias("least"))
        small = large.join(least, "id").where("reached != least").select(
            F.col("reached").alias("id"), F.col("least").alias("reached"))
        stars = saved(small.unionByName(least.withColumnRenamed("least", "reached")).distinct(), name)
    return stars.withColumnRenamed("reached", "component")
