"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the embeddings of all character n-grams of its words; a linear
layer with softmax gives the languages' probabilities. Both are trained by stochastic
gradient descent in numpy on a bounded sample. On a fifth of each language's texts, which
training does not see, a temperature is fitted to the scores and a rejection threshold chosen.

Being linear after the averaging, the trained model reduces to one row of scores per
n-gram bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.shared import bounded_sample, is_held_out, read_documents

BUCKETS = 4096
ONLY_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket's n-grams occur in a text; all zero if it has no letter.

    N-grams are 2 to 4 bytes of the lower-case text. Anything in ASCII but letters counts
    as a space, which marks a word's start or end and never stands inside an n-gram.
    """
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(BUCKETS, np.float32)
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(ONLY_LETTERS) + b" ", np.uint8)
    inner, code = raw != 32, raw.astype(np.uint32)
    counts, grams = np.zeros(BUCKETS), code
    whole = np.ones(len(raw), bool)
    for n in (2, 3, 4):
        grams = grams[:-1] * np.uint32(0x01000193) + code[n - 1:]
        whole = inner[1:] | inner[:-1] if n == 2 else whole[:-1] & inner[n - 2:-1]
        mixed = grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(mixed[whole], minlength=BUCKETS)
    return counts.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # per bucket: what its n-gram adds to each language
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0  # lowest probability at which a prediction is relied on

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = (sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def last_fifths(groups: np.ndarray) -> np.ndarray:
    """True for the last fifth of each group's rows: at least one, but never a group's only row."""
    order = np.argsort(groups, kind="stable")
    sizes = np.bincount(groups)
    from_end = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(groups))
    chosen = np.zeros(len(groups), bool)
    chosen[order] = from_end <= np.repeat(np.where(sizes > 1, np.maximum(sizes // 5, 1), 0), sizes)
    return chosen


def train(counts: np.ndarray, labels: np.ndarray, size: int = 16, epochs: int = 20, step: float = 2.0,
          batch: int = 32, wrong: float = 0.005) -> LanguageModel:
    """Fit embeddings and softmax to n-gram counts (texts x buckets) and their languages.

    The last fifth of each language's texts is kept for the temperature and for the threshold
    at which at most ``wrong`` of the accepted predictions are expected to be wrong. With fewer
    than 20 texts none is kept, and no prediction is accepted. A
    language's texts should come in random order; the languages may come in any.
    """
    languages, y = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(7)
    totals = counts.sum(1)
    x = counts / np.maximum(totals, 1)[:, None]
    kept = last_fifths(y) if len(x) >= 20 else np.zeros(len(x), bool)
    fit = np.flatnonzero(~kept)
    embed = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    target = np.eye(len(languages), dtype=np.float32)[y]
    for epoch in range(epochs):
        rate = step * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            mean = x[rows] @ embed
            z = mean @ out + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = error @ out.T
            out -= rate * mean.T @ error
            bias -= rate * error.sum(0)
            embed -= rate * 20 * x[rows].T @ back  # a bucket is a small part of a text
    model = LanguageModel([str(lang) for lang in languages], embed @ out, bias, accept=2.0)
    if kept.any():
        sums, ys = counts[kept] @ model.scores, y[kept]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(sums, totals[kept])[np.arange(len(ys)), ys] + 1e-9).mean()

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        p = model.probabilities(sums, totals[kept])
        order = np.argsort(-p.max(1))
        errors = np.cumsum(p.argmax(1)[order] != ys[order]) / np.arange(1, len(ys) + 1)
        good = np.flatnonzero(errors <= wrong)
        model.accept = float(p.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def ngram_counts(sample: DataFrame, label: Column) -> tuple[np.ndarray, np.ndarray]:
    """Counts per bucket and the label of every text of a bounded sample, counted on the cluster.

    The texts come in the order of a hash of their ids, however the table is sorted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [subword_counts(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["label"], batch["place"]], ["counts", "label", "place"])

    got = (sample.select("text", label.alias("label"), F.xxhash64("doc_id").alias("place"))
           .mapInArrow(count, "counts binary, label string, place long").toArrow().sort_by("place"))
    counts = np.frombuffer(b"".join(got["counts"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return counts, np.array(got["label"].to_pylist(), dtype=object)


def fit_languages(docs: DataFrame, most: int = 4000) -> LanguageModel | None:
    """Train on at most ``most`` documents with a language; None if there are none."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    chosen = bounded_sample(known, "doc_id", most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts, labels = ngram_counts(sample, F.col("lang"))
    some = counts.sum(1) > 0
    return train(counts[some], labels[some].astype(str)) if some.any() else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row.

    ``score`` is the probability of the predicted language. A text that is NULL or has
    no letter, and any text without a model, is ``und`` with score 0. ``accepted`` is
    false where the score is too low to rely on. Rows are handled one by one.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, totals = np.zeros((batch.num_rows, len(model.bias) if model else 1)), np.zeros(batch.num_rows)
            for i, text in enumerate(batch["text"] if model else []):
                counts = subword_counts(text.as_py())
                sums[i], totals[i] = counts @ model.scores, counts.sum()
            found = totals > 0
            if model:
                p = model.probabilities(sums, totals)
                best, score = p.argmax(1), np.where(found, p.max(1), 0.0)
            else:
                best, score = np.zeros(len(sums), int), np.zeros(len(sums))
            names = [model.languages[b] if ok else "und" for b, ok in zip(best, found)]
            accepted = found & (score >= (model.accept if model else 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score),
                                              pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_documents(spark, tables_dir)
    found = identify(docs, fit_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
