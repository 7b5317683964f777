"""Near-duplicate texts: a Jaccard join on word n-grams over MinHash prefixes.

A text is the set of its runs of five words. Its signature holds minima of many hash
functions, cut into the labels of several prefix tries. All tries are read at one depth: the
greatest at which a pair at the similarity threshold meets in some trie with the target
recall. It follows from the threshold, not from the texts. Texts under one node are candidates.

Candidates are first compared by whole signatures, far enough below the threshold to
lose no pair, which gathers texts into small families. Within a family all pairs are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.links import compare_groups, components
from quaywise.llm.shared import read_documents, saved

TREES, LABEL = 32, 8
_SEEDS = np.random.default_rng(17).integers(1, 1 << 63, (2, TREES * LABEL, 1), dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words; a shorter text is one run."""
    found = (text or "").encode("utf-8", "replace").split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(crc32, found), np.uint64, len(found)) + np.uint64(1)
    runs = np.zeros(max(1, len(hashes) - words + 1), np.uint64)
    for i in range(min(words, len(hashes))):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """Minima of ``TREES * LABEL`` hash functions over a set, 16 bits of each."""
    least = np.full(TREES * LABEL, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 4096):
        np.minimum(least, (runs[start:start + 4096] * _SEEDS[0] + _SEEDS[1]).min(1), out=least)
    return (least >> np.uint64(40)).astype(np.uint16)


def overlap(left: list[bytes], right: list[bytes], similarity: float, most: int = 1 << 20) -> np.ndarray:
    """Which pairs of sets, given as sorted hashes, have at least this Jaccard similarity.

    Common hashes are counted one range of hash values after another, each holding about ``most``
    entries of all sets together, so that memory does not grow with the length of the texts.
    """
    sets = [np.frombuffer(s, np.uint64) for s in (*left, *right)]
    sizes = np.array([len(s) for s in sets])
    ranges = int(sizes.sum()) // most + 1
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
    cuts = np.stack([np.r_[0, np.searchsorted(s, edges), len(s)] for s in sets], axis=1)
    common = np.zeros((len(left), len(right)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start, end in zip(cuts[:-1], cuts[1:]):
        if (start == end).all():
            continue
        owner = np.repeat(np.arange(len(sets)), end - start)
        run = np.concatenate([s[i:j] for s, i, j in zip(sets, start, end)])
        order = np.argsort(run, kind="stable")
        owner, run = owner[order], run[order]
        fresh = np.r_[True, run[1:] != run[:-1], True]
        shared = ~(fresh[:-1] & fresh[1:])
        column, owner = np.cumsum(fresh[:-1] & shared)[shared] - 1, owner[shared]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            i, j = np.searchsorted(column, [first, first + width])
            has = np.zeros((len(sets), width), np.float32)
            has[owner[i:j], column[i:j] - first] = 1
            common += has[:len(left)] @ has[len(left):].T
    union = sizes[:len(left), None] + sizes[len(left):] - common
    return common >= similarity * union - 1e-3


def prefix_length(similarity: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """Longest prefix at which a pair of this similarity matches in some trie with the target recall."""
    length = label
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def link_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, n_links, component_id`` for every row of ``doc_id, text``.

    ``n_links`` counts the other documents at or above the similarity, ``component_id`` is
    the smallest id reachable over such links. Documents of equal word-run sets are
    copies and compared once. NULL, empty and blank texts link with nothing. Rows
    repeated under one id count as copies of each other; a NULL id has no links.
    """
    depth = prefix_length(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "content", "signature"])

    signed = saved(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, content binary, signature binary"), "signatures")
    classes = saved(signed.where("doc_id is not null and content is not null").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "classes")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(29).integers(1, 1 << 63, depth, dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, TREES, LABEL)
            node = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(labels), 1))
            for i in range(depth):
                node = (node ^ labels[:, :, i]) * seeds[i]
                node ^= node >> np.uint64(31)
            yield pa.RecordBatch.from_arrays([pa.array(node.ravel().view(np.int64)),
                                              pa.array(np.repeat(batch["id"].to_numpy(), TREES))], ["grp", "id"])

    tries = saved(classes.select("id", "signature").mapInArrow(nodes, "grp long, id long"), "tries")
    # Near copies meet under the same company in most tries: one node for each set of members is enough.
    crowded = (tries.groupBy("grp").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
                                        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
               .where("n > 1").groupBy("n", "low", "high", "members").agg(F.min("grp").alias("grp")).select("grp"))
    candidates = tries.join(crowded, "grp").join(classes.select("id", "copies", F.col("signature").alias("payload")), "id")
    slack = 5 * (similarity * (1 - similarity) / (TREES * LABEL)) ** 0.5

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(side), np.uint16).reshape(len(side), -1) for side in (left, right))
        return np.stack([(row == b).sum(1) for row in a]) >= (similarity - slack) * TREES * LABEL

    families = components(compare_groups(candidates, alike), "families")
    families = saved(families.unionByName(families.select(F.col("component").alias("id"), "component").distinct()), "family-members")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["grp"], batch["id"], batch["copies"], sets], ["grp", "id", "copies", "payload"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(
        families.join(classes.select("id", "copies"), "id").withColumnRenamed("component", "grp"), "id").dropDuplicates(["id"])
    members = texts.select("grp", "id", "copies", "text").mapInArrow(runs, "grp long, id long, copies long, payload binary")
    exact = saved(compare_groups(members, partial(overlap, similarity=similarity), block=256), "text-links")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes.select("content", "id", "copies").join(links, "id", "left").join(components(exact, "components"), "id", "left")
    return (signed.join(linked, "content", "left")
            .select("doc_id", F.when(F.col("doc_id").isNull(), 0).otherwise(
                F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id")))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; the smallest id of each group is kept."""
    linked = link_texts(read_documents(spark, tables_dir))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
