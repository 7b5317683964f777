"""Token files: documents as one continuous stream of token ids, in ascending id order.

The files are Parquet with one row per chunk of whole documents: where the chunk stands
in its part of the stream, the documents' ids and lengths, and the token ids coded by
``id_coder``. Chunks are read independently, so any executor can decode any of them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quaywise.llm.id_coder import decode, encode
from quaywise.llm.shared import read_documents
from quaywise.session import shared_work_dir

VOCABULARY = "word_bpe_49k.json"
CHUNKS = "part int, ids_before long, doc_ids array<long>, lengths array<long>, coded binary"

# White space to Python's str.split, but characters like any other to the vocabulary.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")

# How the vocabulary cuts words, and the same for texts of ASCII and Latin-1 letters.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
COMMON = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
PIECE = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
CHARACTERS = 1 << 21  # of texts that are encoded together

# The same cuts for whole arrays of common characters, one byte each: digits and marks are pieces alone.
SET_ASIDE, END = "\0", "\1"  # marks for a word with other characters, and for a text's end
SPACE, LETTER, SIGN, DIGIT, MARK = range(5)
LOWER = bytes(ord(chr(c).lower()) for c in range(256))
KINDS = bytes(MARK if not COMMON.fullmatch(chr(c)) else SPACE if chr(c).isspace() else LETTER if chr(c).isalpha()
              else DIGIT if chr(c).isdigit() else SIGN for c in range(256))
# How the vocabulary writes common characters.
WRITTEN = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]
           for c in range(33, 256) if KINDS[c] != MARK}


def split_words(text: str) -> list[str]:
    """The text cut at what the vocabulary takes for white space."""
    return WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def cut_pieces(text: bytes) -> pa.DictionaryArray:
    """The pieces of a text in small letters that ends with a mark, as ``PIECE`` finds them."""
    kinds, chars = np.frombuffer(text.translate(KINDS), np.uint8), np.frombuffer(text, np.uint8)
    starts = np.ones(len(chars), bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] >= DIGIT)
    short = np.flatnonzero((chars == ord("'")) & starts)  # may start a short form, as in it's
    following = chars.take(short + 1), chars.take(short + 2, mode="clip")
    pairs = np.isin(following[0] * np.uint16(256) + following[1], [int.from_bytes(form) for form in (b"re", b"ve", b"ll")])
    letters = np.isin(following[0], list(b"stmd")) + 2 * pairs
    short, letters = short[letters > 0], letters[letters > 0]
    starts[short + 1] = False
    starts[short + 1 + letters] = True
    solid = kinds != SPACE
    chars = chars[solid]
    offsets = np.append(np.flatnonzero(starts[solid]), len(chars)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(chars)]).dictionary_encode()


class WordIds(dict):
    """Token ids per word. This vocabulary never joins letters across white space, so words are encoded alone.

    Nor does it join letters, digits and signs. Words of common characters are therefore cut
    into such pieces, in small letters as the vocabulary has them: far fewer differ than words do.
    """

    def __init__(self, vocabulary: str, most: int = 800_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most
        self.tokenizer.encode_special_tokens = True
        self.cuts = all(rule in vocabulary for rule in (json.dumps(CUTS), '"Lowercase"', '"</w>"'))
        self.tokenize = self.tokenizer.model.tokenize  # for pieces that are cut and written as the vocabulary has them

    def split(self, text: str) -> list[str]:
        """The words of a text, or their pieces where they have common characters only."""
        if self.cuts and COMMON.fullmatch(text):
            return PIECE.findall(text.lower())
        words = split_words(text)
        if not self.cuts:
            return words
        return [part for word in words for part in (PIECE.findall(word.lower()) if COMMON.fullmatch(word) else [word])]

    def learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        pieces = new if self.cuts and COMMON.fullmatch("".join(new)) else [w for w in new if self.cuts and COMMON.fullmatch(w)]
        for piece, written in zip(pieces, " ".join(pieces).translate(WRITTEN).split(" ")):
            self[piece] = array("H", [token.id for token in self.tokenize(written)]).tobytes()
        whole = [word for word in new if word not in self] if len(pieces) < len(new) else []
        for word, encoded in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self[word] = np.array(encoded.ids, "<u2").tobytes()

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """Each text's ids and ``end_id``, 16 bits each. Words with other than common characters are set aside and encoded whole."""
        aside, marked = [], []
        for text in texts:
            if not (self.cuts and COMMON.fullmatch(text)):
                words = split_words(text)
                rare = [not (self.cuts and COMMON.fullmatch(word)) for word in words]
                aside += compress(words, rare)
                text = " ".join(SET_ASIDE if is_rare else word for word, is_rare in zip(words, rare))
            marked += text, END
        pieces = cut_pieces("".join(marked).encode("latin-1").translate(LOWER))
        distinct = b" ".join(pieces.dictionary.to_numpy(zero_copy_only=False)).decode("latin-1").split(" ")
        self.learn({*distinct, *aside})
        end = distinct.index(END)
        entries = [*map(self.__getitem__, distinct), *map(self.__getitem__, aside)]
        entries[end] = np.array([end_id], "<u2").tobytes()
        which = pieces.indices.to_numpy().copy()
        is_end = which == end
        if aside:
            which[which == distinct.index(SET_ASIDE)] = np.arange(len(distinct), len(entries))
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 2
        taken = sizes[which]
        ends = np.cumsum(taken)
        shifts = (np.cumsum(sizes) - sizes)[which] - (ends - taken)  # from a piece's place in the texts to its entry
        ids = np.frombuffer(b"".join(entries), "<u2")[np.arange(ends[-1]) + np.repeat(shifts, taken)].tobytes()
        text_ends = [0, *(2 * ends[is_end]).tolist()]
        return [ids[a:b] for a, b in pairwise(text_ends)]

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """``encode`` for a column of texts, about ``CHARACTERS`` at a time."""
        held, characters = [], 0
        for text in texts:
            held.append(text.as_py() or "")
            characters += len(held[-1])
            if characters >= CHARACTERS:
                yield from self.encode(held, end_id)
                held, characters = [], 0
        if held:
            yield from self.encode(held, end_id)


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One table for all tasks of a worker."""
    return WordIds(vocabulary)


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 1, chunk_ids: int = 1 << 21) -> None:
    """Write all documents' tokens, each followed by ``end_id``, as token files in ``path``.

    Documents are range-partitioned and sorted by ``doc_id``, NULL first; a NULL or empty
    text is just the end id. Repeated ids follow each other. A chunk closes when it
    has ``chunk_ids`` ids, after a whole document.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(open(vocabulary_path, encoding="utf-8").read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = word_ids(vocabulary.value), TaskContext.get().partitionId()
        before, doc_ids, streams, held = 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(streams), "<u2")
            return pa.RecordBatch.from_pylist([{
                "part": part, "ids_before": before, "doc_ids": doc_ids, "lengths": [len(s) // 2 for s in streams],
                "coded": encode(ids)}], schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), table.encode_all(batch["text"], end_id)):
                doc_ids.append(doc_id)
                streams.append(ids)
                held += len(ids) // 2
                if held >= chunk_ids:
                    yield chunk()
                    before, doc_ids, streams, held = before + held, [], [], 0
        if doc_ids:
            yield chunk()

    schema = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("coded", pa.binary())])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, CHUNKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's place in the whole stream and its ids, 16 bits each, checked."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = chunks.groupBy("part").agg(F.sum(lengths).alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["coded"]).astype("<u2").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array([ids[2 * a:2 * b] for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    placed = chunks.join(parts, "part").select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "coded")
    return placed.mapInArrow(unpack, "doc_id long, start long, ids binary")


def wide_crc32(read: DataFrame) -> DataFrame:
    """Checksums of each document's ids as 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), "<u2") for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([crc32(x.astype("<u4")) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token files; place, length and checksum of its ids as read back."""
    path = f"{shared_work_dir(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    write_tokens(read_documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return wide_crc32(read_tokens(spark, path))
