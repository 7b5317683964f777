"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the axis
it then lies closest to. Several hashes make a bucket of a table. Each vector also goes
to the buckets of its second-nearest axes (multiprobe), so a few tables suffice. Vectors
that share a bucket are compared exactly, in double precision.

The number of hashes per table grows with the logarithm of the number of vectors, which
keeps buckets small; the number of tables then follows from the recall wanted for pairs
exactly at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.links import compare_groups, components
from quaywise.llm.shared import saved

PROBES = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of the rows, whose length is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def nearest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The ``PROBES`` signed axes nearest to each row after the rotation numbered ``seed``."""
    width = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for signs in np.random.default_rng([5, seed]).choice([-1.0, 1.0], (3, width)):
        x = hadamard(x * signs)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :PROBES]
    return axes * 2 + (np.take_along_axis(x, axes, 1) < 0)


def buckets(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each row: all combinations of its probes, in every table."""
    found = []
    for table in range(tables):
        codes = np.full((len(x), 1), table, np.int64)
        for axes in (nearest_axes(x, table * hashes + h) for h in range(hashes)):
            codes = (codes[:, :, None] * 1_000_003 + axes[:, None, :]).reshape(len(x), -1)
        found.append(codes)
    return np.concatenate(found, 1)


def plan_tables(rows: int, width: int, cosine: float, recall: float) -> tuple[int, int]:
    """Tables and hashes per table, from how often simulated pairs at the threshold share a probe."""
    hashes = max(1, math.ceil(math.log(max(2, rows * PROBES) / 8) / math.log(2 * width / PROBES)))
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 4000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine ** 2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    meet = (nearest_axes(a, 0)[:, :, None] == nearest_axes(b, 0)[:, None, :]).any((1, 2)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - min(meet, 0.999) ** hashes)))), hashes


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.9999) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors with at least this cosine, ``component_id`` is the
    smallest id reachable over such links. Vectors that are NULL, empty, zero or hold a
    NULL or non-finite component link with nothing, nor do vectors of different length.
    Equal vectors are compared once. Rows of one id should be equal; a NULL id has no links.
    """
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) \
        & F.exists("embedding", lambda v: v != 0)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & good)
    groups = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    size = F.size("embedding").alias("width")
    plans = {width: plan_tables(rows, width, cosine, recall)
             for width, rows in groups.groupBy(size).agg(F.count("*")).collect()}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids, copies = batch["embedding"], batch["id"].to_numpy(), batch["copies"].to_numpy()
            widths = vectors.value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                x = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width)
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = buckets(x, *plans[width])
                each = np.repeat(np.arange(len(x)), codes.shape[1])
                packed = pa.array([v.tobytes() for v in x], pa.binary())
                for part in np.array_split(np.arange(len(each)), max(1, len(each) // 20_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.ravel()[part] * 4099 + width), pa.array(ids[rows][each[part]]),
                         pa.array(copies[rows][each[part]]), packed.take(pa.array(each[part]))],
                        ["grp", "id", "copies", "payload"])

    def near(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(side)).reshape(len(side), -1) for side in (left, right))
        return a @ b.T >= cosine

    schema = "grp long, id long, copies long, payload binary"
    bucketed = groups.mapInArrow(hashed, schema)
    ids = components(compare_groups(bucketed, near), "vector-links")
    grouped = groups.join(ids.unionByName(
        ids.select(F.col("component").alias("id"), "component").distinct()), "id", "left")

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch["embedding"]:
                x = np.array(vector.as_py())
                x = x / np.abs(x).max()
                packed.append((x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["component"], batch["id"], batch["copies"], pa.array(packed, pa.binary())],
                                             ["grp", "id", "copies", "payload"])

    members = grouped.where(F.col("component").isNotNull()).mapInArrow(unit, schema)
    links = compare_groups(members, near).groupBy("id").agg(F.sum("links").alias("links"))
    classes = grouped.join(links, "id", "left").select(
        F.col("embedding").alias("_e"), F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (vectors.select("vec_id", F.when(good & F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("_v"))
            .join(classes, F.col("_v") == F.col("_e"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    linked = link_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
