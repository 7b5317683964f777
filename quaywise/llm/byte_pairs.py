"""Byte-level BPE: text to token ids and back, by the merge ranks of a ``.tiktoken`` file.

The split pattern cuts a text into pieces; inside a piece the pair of neighbouring
parts with the lowest rank is merged again and again, leftmost first. The pair ranks
sit at the leaves of a segment tree over the piece's byte positions, whose root is
the next merge. A merge changes two leaves and removes one, so a piece of n bytes
takes O(n log n) however long it is. Pieces repeat, so each worker remembers theirs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.shared import read_documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = 1 << 62


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The vocabulary: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after = list(range(1, n + 2))    # where the part that starts here ends
    before = list(range(-1, n))      # where the part before it starts
    width = 1 << (n - 1).bit_length()
    # A leaf holds rank * width + position, so that of equal ranks the leftmost is the least.
    tree = [NO_PAIR] * (2 * width)
    for at in range(n - 1):
        rank = ranks.get(piece[at:at + 2])
        if rank is not None:
            tree[width + at] = rank * width + at
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while (least := tree[1]) != NO_PAIR:
        at = least % width
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        for start in (gone, at, before[at]):
            if start < 0:
                continue
            value, middle = NO_PAIR, after[start]
            if start != gone and middle < n:
                rank = ranks.get(piece[start:after[middle]])
                if rank is not None:
                    value = rank * width + start
            node = start + width
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class PieceCache(dict):
    """Encoded pieces, as little-endian 32-bit ids; starts afresh when it holds ``most``."""

    def __init__(self, vocabulary: bytes, most: int = 800_000):
        super().__init__()
        self.ranks, self.most = read_ranks(vocabulary), most

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(i.to_bytes(4, "little") for i in merge_pairs(piece.encode(), self.ranks))
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def piece_cache(vocabulary: bytes) -> PieceCache:
    """One cache for all tasks of a worker."""
    return PieceCache(vocabulary)


def encoder(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of ``doc_id, text`` into ``doc_id, ids``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, pieces = piece_cache(vocabulary.value), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            ids = [b"".join(map(cache.__getitem__, pieces.findall(text.as_py() or ""))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode


def decoder(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to batches."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary.value).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, memoryview(ids.as_buffer()).cast("I"))) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return decode


def share_vocabulary(spark: SparkSession, ranks_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(open(ranks_path, "rb").read())


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids binary`` per row: token ids as little-endian unsigned 32-bit integers.

    A NULL or empty text has no ids. Rows are handled one by one: NULL or repeated ids
    and repeated rows come out as they went in, an empty table gives an empty one.
    """
    encode = encoder(share_vocabulary(docs.sparkSession, ranks_path))
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded binary``: the bytes that the ids stand for."""
    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return encoded.mapInArrow(decoder(share_vocabulary(encoded.sparkSession, ranks_path)), schema)


def tokenize(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of each text and the text decoded from them: ``doc_id, ids, decoded``.

    One worker does both, so that an executor keeps half as many workers with a piece cache.
    """
    vocabulary = share_vocabulary(docs.sparkSession, ranks_path)
    encode, decode = encoder(vocabulary), decoder(vocabulary)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode(encode(batches)), "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Number and checksum of each document's ids, and checksum of what they decode to."""
    tokens = tokenize(docs, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document."""
    return token_digests(read_documents(spark, tables_dir))
