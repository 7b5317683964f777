"""Groups spelling variants: words one edit apart, led by the spelling that is used most.

Of two disjoint halves of a word, one edit leaves at least one alone, and moves it by one place at
most. So one word of a pair gives its halves, the other the pieces that stand where an edit
could have put them, and both meet where these are equal. As many words share a half, the
half with the edit is halved again: one of its parts is whole, too, and must match as well.
What meets is verified. Every pair one edit apart meets, and no list of all pairs is built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.llm.shared import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_by_document(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: how often each run of letters occurs in each text, A to Z in lower case.

    A NULL text has none. Each row is counted by itself, with its own id, NULL or repeated.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = Counter(map(lower, LETTERS.findall(text.as_py() or "")))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(words), pa.int64()), pa.array(words, pa.string()),
                                                  pa.array(words.values(), pa.int64())], ["doc_id", "word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, word string, n long")


def lower(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(LOWER)


def _pieces(length: Column, word: Column, own: Column) -> list[Column]:
    """Keys of a word of ``own`` letters in pairs whose shorter word has ``length``.

    A key names the half that is whole and the part of the other half that is whole. Pieces before the
    edit are measured from the start, pieces after it from the end.
    """
    half = F.floor(length / 2)
    rest_first, rest_last = F.floor(half / 2), F.floor((length - half) / 2)

    def head(start: Column, size: Column) -> Column:
        return F.substring(word, start + 1, size)

    def tail(end: Column, size: Column) -> Column:
        return F.substring(word, own - end - size + 1, size)

    zero, last = F.lit(0), length - half
    wholes = [(head(zero, half), head(half, rest_last)), (head(zero, half), tail(zero, last - rest_last)),
              (tail(zero, last), head(zero, rest_first)), (tail(zero, last), tail(last, half - rest_first))]
    return [F.xxhash64(length, F.lit(i), *pieces) for i, pieces in enumerate(wholes)]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words exactly one letter inserted, deleted or replaced apart, both ways round."""
    size = F.length("word")
    halves = words.select("word", "n", size.alias("size"), F.explode(F.array(*_pieces(size, F.col("word"), size))).alias("key"))
    lengths = words.withColumn("shorter", F.explode(F.array(size - 1, size)))
    grams = lengths.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "shorter",
                           F.explode(F.array(*_pieces(F.col("shorter"), F.col("word"), size))).alias("key"))
    met = halves.join(grams, "key").where((F.col("size") == F.col("shorter")) & ((F.length("near") > F.col("size")) | (F.col("word") < F.col("near"))))
    pairs = saved(met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word that has one.

    Every form is used several times as often as its word, so chains end, after a few steps.
    Each round doubles the length followed.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots")
        if roots.where(F.col("onward").isNotNull()).isEmpty():
            return roots.drop("onward")
        roots = roots.drop("onward")


def spelling_groups(counts: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``shortest`` letters that occurs ``least`` times.

    ``counts`` has ``word, n``, in any number of rows per word; NULL words are left out. ``n_near`` is the
    number of such words one edit away. The most frequent of them (the first in code-point order
    among equals) is the word's ``form`` if it occurs ``times`` as often as the word, else there is none.
    ``root`` is the last form of the chain that starts at the word, or the word itself. ``times`` must exceed 1.
    """
    words = saved(counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                  .where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    leads = -F.col("best.less") >= times * F.col("n")
    formed = saved(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
                                F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
