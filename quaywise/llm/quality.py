"""Quality classifier: a factorisation machine over words, structure and metadata.

The machine adds to a linear model the interactions of all feature pairs, each the
product of the two features' low-rank vectors. The sum over pairs equals half of
"square of the sum minus sum of the squares", so a text is scored in time linear in
its features. Features are the text's hashed words by share, statistics of its
structure, and numeric metadata columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.shared import bounded_sample, is_held_out, read_documents, short_batches

BUCKETS = 1 << 14
_BYTES = np.arange(256)
# Classes of bytes whose shares describe a text.
BYTE_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128,
    np.isin(_BYTES, list(b" \t")), _BYTES == 10, np.isin(_BYTES, list(b".,;:'\"-()?")), np.isin(_BYTES, list(b"!")),
    np.isin(_BYTES, list(b"#*$%&<>@~^=+_\\/")), np.isin(_BYTES, list(b"|{}[]")), _BYTES < 9], axis=1).astype(float)
STATISTICS = BYTE_CLASSES.shape[1] + 8


def structure(raw: bytes, words: int, different: int, commonest: int, lines: list[bytes]) -> np.ndarray:
    """Shares of the byte classes, then length, word and line statistics of a text."""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = counts @ BYTE_CLASSES / max(1, len(raw))
    return np.append(np.sqrt(shares), [
        np.log1p(len(raw)), np.log1p(words), len(raw) / max(1, words) / 10, different / max(1, words),
        different / max(1, words) ** 0.7, commonest / max(1, words), len(set(lines)) / len(lines), np.log1p(len(raw) / len(lines))])


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's different words (bucket numbers), their weights, and its statistics."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
    found, n = np.unique(hashes.astype(np.int64), return_counts=True)
    share = np.sqrt(n / max(1, len(words)))
    return found, share, structure(raw, len(words), len(found), int(n.max(initial=0)), raw.split(b"\n"))


@dataclass
class FactorisationMachine:
    """Weights ``linear`` and vectors ``pairs`` of the words first, then of the dense features."""
    bias: float
    linear: np.ndarray
    pairs: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def dense(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.scale, -4, 4)

    def score(self, words: np.ndarray, share: np.ndarray, statistics: np.ndarray) -> float:
        at = np.concatenate([words, BUCKETS + np.arange(len(statistics))])
        x = np.concatenate([share, self.dense(statistics)])
        weighted = self.pairs[at] * x[:, None]
        z = self.bias + self.linear[at] @ x + 0.5 * (weighted.sum(0) ** 2 - (weighted ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 12,
          step: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by stochastic gradient descent with per-weight step sizes (AdaGrad) on the log loss."""
    rng = np.random.default_rng(11)
    statistics = np.stack([t[2] for t in texts])
    model = FactorisationMachine(
        0.0, np.zeros(BUCKETS + statistics.shape[1]), rng.normal(0, 0.01, (BUCKETS + statistics.shape[1], rank)),
        statistics.mean(0), statistics.std(0) + 1e-3)
    dense = model.dense(statistics)
    tail = BUCKETS + np.arange(statistics.shape[1])
    rows = [(np.concatenate([w, tail]), np.concatenate([s, d])) for (w, s, _), d in zip(texts, dense)]
    linear_g, pairs_g, bias_g = np.full(len(model.linear), 1e-2), np.full(model.pairs.shape, 1e-2), 1e-2
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            v = model.pairs[at]
            weighted = v * x[:, None]
            total = weighted.sum(0)
            z = model.bias + model.linear[at] @ x + 0.5 * (total ** 2 - (weighted ** 2).sum(0)).sum()
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[i]
            g = error * x + decay * model.linear[at]
            linear_g[at] += g ** 2
            model.linear[at] -= step * g / np.sqrt(linear_g[at])
            g = error * (x[:, None] * total - v * x[:, None] ** 2) + decay * v
            pairs_g[at] += g ** 2
            model.pairs[at] -= step / 2 * g / np.sqrt(pairs_g[at])
            bias_g += error ** 2
            model.bias -= step * error / np.sqrt(bias_g)
    return model


def _metadata(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``doc_id, text, metadata``: the numeric columns as logarithms, NULL and missing ones as -1."""
    values = [F.coalesce(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))), F.lit(-1.0)) if c in docs.columns
              else F.lit(-1.0) for c in columns]
    return docs.select("doc_id", "text", F.array(*values).cast("array<double>").alias("metadata"))


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",),
                most: int = 6000) -> FactorisationMachine | None:
    """Train on at most ``most`` labelled documents (``doc_id, quality``); None if there are none."""
    chosen = bounded_sample(labels.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", most)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [text_features(text.as_py()) for text in batch["text"]]
            dense = [np.append(s, m.as_py()) for (_, _, s), m in zip(got, batch["metadata"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.astype(np.int32).tobytes() for w, _, _ in got], pa.binary()),
                 pa.array([s.astype(np.float32).tobytes() for _, s, _ in got], pa.binary()),
                 pa.array([d.tobytes() for d in dense], pa.binary()), batch["quality"], batch["doc_id"]],
                ["words", "share", "dense", "quality", "doc_id"])

    sample = _metadata(docs, metadata).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", "metadata", F.col("quality").cast("int").alias("quality"))
    with short_batches(docs.sparkSession):
        got = (sample.mapInArrow(extract, "words binary, share binary, dense binary, quality int, doc_id long")
               .toArrow().sort_by("doc_id"))
    if not got.num_rows:
        return None
    texts = [(np.frombuffer(w, np.int32), np.frombuffer(s, np.float32), np.frombuffer(d)) for w, s, d in
             zip(*(got[c].to_pylist() for c in ("words", "share", "dense")))]
    return train(texts, np.array(got["quality"].to_pylist(), float))


def score_quality(docs: DataFrame, model: FactorisationMachine | None,
                  metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``doc_id, score``: how likely each document is a good one, 0 to 1.

    NULL and empty texts are scored by what their statistics say; without a model
    every document gets 0.5. Rows are handled one by one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text, extra in zip(batch["text"], batch["metadata"]):
                if model is None:
                    scores.append(0.5)
                    continue
                words, share, statistics = text_features(text.as_py())
                scores.append(model.score(words, share, np.append(statistics, extra.as_py())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return _metadata(docs, metadata).mapInArrow(score, "doc_id long, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
