"""Nearest neighbours by cross-polytope hashing.

A unit vector is rotated by random signs and fast Hadamard transforms; its cell is the signed
axis it then lies nearest to, or a few such axes in large tables. Every vector is stored once in
each of a few tables. A query looks into the cells whose axes it lies nearest to (multiprobe),
and all it meets there is ranked by its exact distance.

How many cells a query must look into depends on the data, so it is measured: for a bounded
sample of queries the true neighbours are found by comparing them with every row, and the
probes are doubled until the cells looked into hold the wanted share of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.shared import bounded_sample, saved
from quaywise.llm.vectors import hadamard
from quaywise.operators.joins import broadcast_if_small

TABLES = 4
CELL_ROWS = 500  # rows an average cell should hold
BLOCK = 10_000  # most rows of either side that are compared at once
PAIRS = 200_000
FOUND = "query_id long, vec_id long, score double"


def axis_values(x: np.ndarray, seed: int) -> np.ndarray:
    """How far each unit row reaches along every signed axis after the rotation numbered ``seed``."""
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for signs in np.random.default_rng([12, seed]).choice([-1.0, 1.0], (3, width)):
        x = hadamard(x * signs)
    return np.concatenate([x, -x], 1)


def nearest_cells(x: np.ndarray, hashes: int, probes: int) -> np.ndarray:
    """The cells each row looks into, the nearest of every table first: rows x (tables * probes).

    A cell is one axis for each of ``hashes`` rotations, and is nearer the greater the sum of
    their values. The best sums are made of the best parts, so only these are combined.
    """
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = []
    for table in range(TABLES):
        cells, sums = np.full((len(x), 1), table * 5003 + x.shape[1], np.int64), np.zeros((len(x), 1))
        for h in range(hashes):
            values = axis_values(x, table * hashes + h)
            best = np.argsort(-values, axis=1, kind="stable")[:, :probes]
            sums = (sums[:, :, None] + np.take_along_axis(values, best, 1)[:, None]).reshape(len(x), -1)
            cells = (cells[:, :, None] * 1_000_003 + best[:, None]).reshape(len(x), -1)
            best = np.argsort(-sums, axis=1, kind="stable")[:, :probes]
            sums, cells = np.take_along_axis(sums, best, 1), np.take_along_axis(cells, best, 1)
        found.append(cells)
    return np.concatenate(found, 1)


def with_cells(vectors: DataFrame, hashes: int, probes: int) -> DataFrame:
    """``vectors`` with ``cells``, the cells that each looks into."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [None] * batch.num_rows
            widths = batch["embedding"].value_lengths().to_numpy()
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for part in np.array_split(rows, -(-len(rows) // 500)):
                    x = batch["embedding"].take(pa.array(part)).flatten().to_numpy().reshape(len(part), -1)
                    for row, found in zip(part, nearest_cells(x.astype(float), hashes, probes)):
                        cells[row] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(place, f"vec_id long, embedding {kind}, cells array<long>")


def nearest_of(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and exact distances of the ``k`` rows of ``x`` nearest to each query, smaller ids first among equals."""
    squares, found = (x * x).sum(1), []
    for part in np.array_split(np.arange(len(q)), -(-len(q) * len(x) // 4_000_000)):
        own = (q[part] ** 2).sum(1)
        rough = own[:, None] + squares - 2 * q[part] @ x.T
        rough[q_ids[part][:, None] == ids] = np.inf
        limit = np.partition(rough, k - 1, 1)[:, k - 1] if len(x) > k else np.full(len(part), np.inf)
        margin = 1e-12 * (own + squares.max())
        near, at = np.nonzero((rough <= (limit + margin)[:, None]) & (rough < np.inf))
        far = [np.sqrt(((q[part[a]] - x[b]) ** 2).sum(1)) for a, b in
               zip(np.array_split(near, len(near) // PAIRS + 1), np.array_split(at, len(at) // PAIRS + 1))]
        score = np.concatenate(far)
        order = np.lexsort((ids[at], score, near))
        place = np.arange(len(order)) - np.searchsorted(near[order], near[order])
        order = order[place < k]
        found.append((q_ids[part][near[order]], ids[at[order]], score[order]))
    return tuple(np.concatenate(column) for column in zip(*found))


def search_cells(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each query's ``k`` nearest among the rows it shares a cell with.

    Both sides have ``vec_id, embedding, cells``. A crowded cell is dealt into blocks of at most
    about ``BLOCK`` rows, and its queries too; each pair of blocks is a group of its own.
    """
    def split(side: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        each = side.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        crowded = side.select(F.explode("cells").alias("cell")).groupBy("cell").count().where(F.col("count") > BLOCK)
        return each, crowded.select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias(name))

    (asked, many_asked), (stored, many_stored) = split(queries, "a"), split(rows, "b")
    blocks = broadcast_if_small(saved(many_asked.join(many_stored, "cell", "full"), "crowded-cells"), 1_000_000)

    def deal(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, copied for every block of the other side."""
        count = F.coalesce(own, F.lit(1))
        return (side.join(blocks, "cell", "left").withColumn(f"{own}_at", F.pmod(F.xxhash64("vec_id", F.lit(own)), count).cast("int"))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
                .select("cell", "a_at", "b_at", "vec_id", "embedding").toDF("cell", "a_at", "b_at", "vec_id", "embedding"))

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = [np.zeros(0, kind) for kind in (np.int64, np.int64, float)]
        if len(asked) and len(stored):
            (q_ids, q), (ids, x) = [(t["vec_id"].to_numpy(), t["embedding"].combine_chunks().flatten().to_numpy().astype(float)
                                     .reshape(len(t), -1)) for t in (asked, stored)]
            found = nearest_of(q_ids, q, ids, x, k)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found)))

    group = ["cell", "a_at", "b_at"]
    found = (deal(asked, "a", "b").groupBy(*group).cogroup(deal(stored, "b", "a").groupBy(*group)).applyInArrow(compare, FOUND)
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def everywhere(vectors: DataFrame) -> DataFrame:
    """Vectors of one length all in one cell, so that a search compares everything."""
    return vectors.select("vec_id", "embedding", F.array(F.size("embedding").cast("long")).alias("cells"))


def measure_probes(queries: DataFrame, vectors: DataFrame, hashes: int, k: int, recall: float, most: int) -> int:
    """Probes per table with which at most ``most`` sampled queries meet ``recall`` of their true neighbours."""
    sample = saved(bounded_sample(queries, "vec_id", most), "sampled-queries")
    true = saved(search_cells(everywhere(sample), everywhere(vectors), k), "true-neighbours").select("query_id", "vec_id").toPandas()
    wanted = sorted({*true["query_id"], *true["vec_id"]})  # at most (k + 1) * most
    if not wanted:
        return 1
    ids = vectors.sparkSession.createDataFrame([(int(i),) for i in wanted], "vec_id long")
    x = {r.vec_id: np.array(r.embedding, float) for r in vectors.join(F.broadcast(ids), "vec_id").collect()}
    stored = {i: set(nearest_cells(v[None], hashes, 1)[0].tolist()) for i, v in x.items()}
    probes, whole = 1, (2 * max(1 << (len(v) - 1).bit_length() for v in x.values())) ** hashes
    while probes < whole:
        looked = {i: set(nearest_cells(x[i][None], hashes, probes)[0].tolist()) for i in set(true["query_id"])}
        if np.mean([bool(looked[a] & stored[b]) for a, b in zip(true["query_id"], true["vec_id"])]) >= recall:
            break
        probes = math.ceil(probes * 1.5)
    return min(probes, whole)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, sampled: int = 100) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance between the vectors as given, in double precision, and
    equal distances go to the smaller id. Rows with a NULL id and vectors that are NULL, empty,
    zero or hold a NULL or non-finite component take no part. Only vectors of one length are
    compared. Rows that share the query's id are not its neighbours; repeated ids give one result.
    A query that meets fewer than ``k`` rows in its cells is compared with every row instead.
    """
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) \
        & F.exists("embedding", lambda v: v != 0)
    usable = saved(vectors.where(F.col("vec_id").isNotNull() & good)
                   .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asked")), "usable-vectors")
    rows, queries = usable.drop("asked"), usable.where("asked").drop("asked")
    count, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    hashes = max(1, round(math.log(max(1, count) / CELL_ROWS) / math.log(2 << (width - 1).bit_length())) if count > CELL_ROWS else 1)
    probes = measure_probes(queries, rows, hashes, k, recall, sampled)
    found = saved(search_cells(with_cells(queries, hashes, probes), saved(with_cells(rows, hashes, 1), "stored-vectors"), k), "neighbours")
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = saved(queries.join(served, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    rest = search_cells(everywhere(short), everywhere(rows), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
