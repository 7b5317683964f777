"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted as Rabin-Karp fingerprints. The words of many texts form one row of
numbers, and sums over prefixes of a polynomial in them give the fingerprint of every run of
words at once. Fingerprints are counted in the task, then across the cluster, with two
documents that hold the phrase as pointers. Only frequent phrases are ever written out: they are
read in both documents, and the texts must agree.

Phrases are counted by length. A phrase can only be frequent if the two phrases one word
shorter that it is made of are, so rarer ones are left out before the shuffle. Which ones
are frequent is told by a bit table of fixed size; a wrong hit in it costs a row, never a count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.shared import read_documents, saved
from quaywise.operators.joins import broadcast_if_small

ENDS = b".,;:!?\n\x0b\x0c\r"  # a phrase never reaches across these
PLAIN = bytes.maketrans(ENDS, b"\n" * len(ENDS))
TOKEN = re.compile(rb"[^ \t\n]+|\n")
WORD = r"[^ \t.,;:!?\n\x0B\f\r]+"
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd, so that their powers can be undone
FILTER_BITS = 1 << 27
TALLY = ["print", "proof", "a", "first", "last"]
TOKENS = 400_000  # tokens whose phrases are counted at once


class WordHashes(dict):
    """Two 64-bit hashes per word, side by side; zeros for the end of a piece."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 300_000:
            self.clear()
        self[word] = value = bytes(16) if word == b"\n" else blake2b(word, digest_size=16).digest()
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """One table for all tasks of a worker."""
    return WordHashes()


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A to Z in lower case, and a line feed wherever a piece ends."""
    return TOKEN.findall((text or b"").lower().translate(PLAIN))


@lru_cache(maxsize=None)  # one entry per power of two
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of both bases and of their inverses, modulo 2 ** 64."""
    inverse = [pow(int(base), -1, 1 << 64) for base in BASES]
    return tuple(np.multiply.accumulate(np.concatenate([np.ones((1, 2), np.uint64), np.tile(np.array(b, np.uint64), (size - 1, 1))]))
                 for b in (BASES, inverse))


class Fingerprints:
    """Fingerprints of all runs of words in one row of tokens, which may hold many texts."""

    def __init__(self, hashes: bytes, seeds: np.ndarray):
        self.words = np.frombuffer(hashes, np.uint64).reshape(-1, 2)
        self.seeds = seeds  # per token: the hash of its text's language
        up, self.down = powers(1 << max(10, len(self.words).bit_length()))
        self.sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(self.words * up[:len(self.words)], axis=0)])

    def of(self, n: int) -> np.ndarray:
        """Both fingerprints of every run of ``n`` tokens."""
        count = max(0, len(self.words) - n + 1)
        return (self.sums[n:] - self.sums[:-n])[:count] * self.down[:count] ^ self.seeds[:count, None]

    def frequent(self, n: int, filters: list[np.ndarray]) -> np.ndarray:
        """Where a run of ``n`` words starts whose shorter phrases may all be frequent."""
        whole = self.words[:, 0] != 0
        for size, bits in enumerate(filters[:n - 1], 1):
            at = self.of(size)[:, 0] % np.uint64(FILTER_BITS)
            whole = whole & (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
            whole = whole[1:] & whole[:-1]
        return np.flatnonzero(whole)


def seed_of(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def tally(found: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """How often each pair of fingerprints occurs, and the least and greatest place among them."""
    order = np.argsort(found[:, 0])
    new = np.diff(found[order, 0], prepend=0) != 0
    if (np.diff(found[order, 1], prepend=0) != 0)[~new].any():  # two phrases share the first fingerprint
        order = np.lexsort((found[:, 1], found[:, 0]))
        new = (np.diff(found[order], axis=0, prepend=0) != 0).any(1)
    new[:1] = True
    found, places, starts = found[order], places[order], np.flatnonzero(new)
    if not len(starts):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 5, TALLY)
    columns = (found[starts, 0].view(np.int64), found[starts, 1].view(np.int64), np.diff(starts, append=len(found)),
               np.minimum.reduceat(places, starts), np.maximum.reduceat(places, starts))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], TALLY)


def count_phrases(docs: DataFrame, n: int, least: int, filters: list[Broadcast]) -> DataFrame:
    """``print, proof, a, first, last`` of every phrase of ``n`` words that occurs ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hashes, places, seeds, lengths, held = [f.value for f in filters], [], [], [], [], 0

        def counted() -> pa.RecordBatch:
            prints = Fingerprints(b"".join(hashes), np.repeat(np.array(seeds, np.uint64), lengths))
            at = prints.frequent(n, bits)
            return tally(prints.of(n)[at], np.repeat(np.array(places, np.int64), lengths)[at])

        for batch in batches:
            for text, lang, place in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist(), batch["place"].to_pylist()):
                words = tokens_of(text.as_py())
                hashes.append(b"".join(map(word_hashes().__getitem__, words)) + bytes(16))
                places.append(place)
                seeds.append(seed_of(lang))
                lengths.append(len(words) + 1)
                held += lengths[-1]
                if held >= TOKENS:
                    yield counted()
                    hashes, places, seeds, lengths, held = [], [], [], [], 0
        if lengths:
            yield counted()

    found = docs.select("text", "lang", "place").mapInArrow(count, "print long, proof long, a long, first long, last long")
    return (found.groupBy("print", "proof").agg(F.sum("a").alias("a"), F.min("first").alias("first"), F.max("last").alias("last"))
            .where(F.col("a") >= least))


def bit_table(prints: DataFrame) -> Broadcast:
    """A bit for each fingerprint, in ``FILTER_BITS`` bits however many there are."""
    # The fingerprint is unsigned; its low bits are the same in a signed number.
    at = F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1))
    cells = prints.select(F.shiftrightunsigned(at, 6).alias("cell"), at.bitwiseAND(F.lit(63)).alias("bit")) \
        .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 6, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return prints.sparkSession.sparkContext.broadcast(table)


def write_out(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """``lang, size, phrase, a``: the counted phrases as texts, read in both documents that their pointers name."""
    pointers = counted.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("place"), "print", "proof", "a", "size")
    wanted = saved(pointers.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("size", "print", "proof", "a"))).alias("wanted")), "pointers")
    sources = docs.join(wanted, "place").select("text", "lang", "wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["wanted"].flatten()
            every = {name: listed.field(name).to_numpy() for name in ("size", "print", "proof", "a")}
            pairs, ends = np.stack([every["print"], every["proof"]], 1), np.cumsum(batch["wanted"].value_lengths().to_numpy())
            taken, phrases, langs, start = [], [], [], 0
            for text, lang, end in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist(), ends.tolist()):
                words = tokens_of(text.as_py())
                prints = Fingerprints(b"".join(map(word_hashes().__getitem__, words)), np.full(len(words), seed_of(lang), np.uint64))
                cuts = start + np.searchsorted(every["size"][start:end], np.arange(1, every["size"][end - 1] + 2))
                for n, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist()), 1):  # in order of size, then fingerprint
                    found = prints.of(n).view(np.int64) if high > low else pairs[:0]
                    rows = low + np.searchsorted(pairs[low:high, 0], found[:, 0]).clip(max=max(0, high - low - 1))
                    at = np.flatnonzero((found == pairs[rows]).all(1))
                    places = dict(zip(rows[at].tolist(), at.tolist()))
                    taken += places
                    phrases += [b" ".join(words[i:i + n]) for i in places.values()]
                langs += [lang] * (len(taken) - len(langs))
                start = end
            rows = np.array(taken, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), *(pa.array(every[name][rows]) for name in ("size", "print", "proof")),
                 pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(every["a"][rows])],
                ["lang", "size", "print", "proof", "phrase", "a"])

    texts = sources.mapInArrow(read, "lang string, size int, print long, proof long, phrase string, a long")
    agreed = texts.groupBy("print", "proof", "size").agg(
        *(F.min(c).alias(c) for c in ("lang", "phrase", "a")), F.max("phrase").alias("other"))
    return agreed.select("lang", "size", F.when(F.col("phrase") == F.col("other"), F.col("phrase")).otherwise(
        F.raise_error(F.lit("two phrases share both fingerprints"))).alias("phrase"), "a")


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, size, phrase, a``: every phrase of up to ``longest`` words that occurs ``least`` times in its language."""
    # A document is found again by a hash of its id and text, so NULL and repeated ids do no harm.
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"), F.xxhash64("doc_id", "text").alias("place"))
    filters, counted = [], []
    for n in range(1, longest + 1):
        counted.append(saved(count_phrases(docs, n, least, filters), f"phrases-{n}").withColumn("size", F.lit(n)))
        if n < longest:
            filters.append(bit_table(counted[-1]))
    every = counted[0]
    for more in counted[1:]:
        every = every.unionByName(more)
    return write_out(docs, every)


def cut_scores(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of each phrase of several words, by its weakest cut.

    A cut's score is a million times ``a * a / (l * r)``, rounded down, for the counts ``l`` and ``r`` of
    both sides. It is computed in decimals, exactly, for counts below 10 ** 15.
    """
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = F.array_join(F.slice(F.split("phrase", " "), 1, F.col("k")), " ")
    cuts = cuts.withColumn("left", left).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    known = broadcast_if_small(phrases, 100_000)
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(15)) * cast(a as decimal(15)) * 1000000BD div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    weakest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: how often the most frequent longer phrase around each phrase occurs."""
    def parts(words: Column) -> Column:
        sizes = F.sequence(F.lit(2), F.size(words) - 1)
        return F.flatten(F.transform(sizes, lambda n: F.transform(
            F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))

    return (phrases.where("size > 2").select("lang", "a", F.explode(parts(F.split("phrase", " "))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, share: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``longest`` words of each language.

    Everything is counted within a language, NULL being ``und``: ``a`` is how often the phrase occurs,
    ``l`` and ``r`` how often the two sides of its weakest cut do, ``n`` the number of all words. Phrases
    that occur in a longer one ``share`` percent of the time or more are left out. A NULL text has no
    words, and every row counts, repeated ones too.
    """
    phrases = saved(frequent_phrases(docs, longest, least), "phrases")
    scored = cut_scores(phrases).join(inside_longer(phrases), ["lang", "phrase"], "left")
    apart = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(
        F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(read_documents(spark, tables_dir))
