"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates between 0 and
``most`` that meet the targets, entropy balancing takes the ones closest to a common
prior rate; they have the form ``most / (1 + exp(-(prior + tilt * length)))`` with one
tilt per source. The tilts minimise a convex function, found by Newton steps whose
sums run over all documents on the cluster. Rates then become whole copies.

Rates depend on source and length only, so every step after the word count works on
one row per source and length.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.shared import WORD_PATTERN, read_documents, saved

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    The sources, by name with NULL last, take the weights in turn and share ``share``
    times all words. No target passes ``most`` times its source; what is cut off goes
    to the others by weight. That is one common level per unit of weight, found by
    going through the sources in the order in which they fill up.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (sources.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("cap") >= F.col("weight") * F.col("level") * (1 - 1e-12),
                                              F.struct(F.col("cap") / F.col("weight"), "level"))).over(whole)["level"])
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target")))


def tilted_rate(tilt: Column, length: Column, prior: float, most: float) -> Column:
    """Expected copies of a document of this relative length."""
    return most / (1 + F.exp(-(F.lit(math.log(prior / (most - prior))) + tilt * length)))


def balance(lengths: DataFrame, targets: DataFrame, prior: float = 1.0, most: float = 2.0,
            tolerance: float = 1e-4, rounds: int = 40) -> DataFrame:
    """``lengths (source, size, docs)`` with ``rate``, so that each source's words meet its target.

    Newton steps on the dual, one tilt per source. A step that leaves the interval
    known to hold the solution is replaced by that interval's middle, so every
    source converges. Sources to be taken ``most`` times over need no tilt.
    """
    unit = F.col("source_size") / F.greatest(F.col("n_docs"), F.lit(1))
    cells = saved(lengths.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
                  .withColumn("n_docs", F.sum("docs").over(Window.partitionBy("source")))
                  .withColumn("length", F.coalesce(F.try_divide(F.col("size"), unit), F.lit(0.0)))
                  .withColumn("goal", F.coalesce(F.try_divide(F.col("target"), unit), F.lit(0.0)))
                  .withColumn("full", F.col("target") >= F.col("source_size") * most * (1 - 1e-9)), "lengths")
    state = cells.where(~F.col("full")).select("source").distinct().select(
        "source", F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.lit(False).alias("done"))
    for _ in range(rounds):
        rate = tilted_rate(F.col("tilt"), F.col("length"), prior, most)
        words = F.col("docs") * F.col("length") * rate
        sums = (cells.where(~F.col("full")).join(state.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                .groupBy("source", "tilt", "low", "high")
                .agg((F.sum(words) - F.first("goal")).alias("over"), F.first("goal").alias("goal"),
                     F.sum(words * F.col("length") * (1 - rate / most)).alias("slope")))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("over", "slope")
        state = saved(sums.select(
            "source", F.when(F.abs("over") <= F.col("goal") * tolerance, F.col("tilt"))
            .when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"),
            (F.abs("over") <= F.col("goal") * tolerance).alias("done")), "tilts")
        if state.where(~F.col("done")).isEmpty():
            break
    return (cells.join(state.select(F.col("source").alias("_s"), "tilt"), F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn("rate", F.when(F.col("full"), F.lit(float(most)))
                        .otherwise(tilted_rate(F.col("tilt"), F.col("length"), prior, most)))
            .select("source", "size", "part", "docs", "rate"))


def whole_copies(cells: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies per cell of one source, from the longest documents to the shortest.

    What rounding one cell adds or leaves out is made up for by the next, so the
    source's total misses its target by less than the shortest documents.
    """
    cells = cells.sort_values(["size", "part"], ascending=[False, True], ignore_index=True)
    copies, owed = [], 0.0
    for size, docs, rate in zip(cells["size"].tolist(), cells["docs"].tolist(), cells["rate"].tolist()):
        owed += docs * rate * size
        take = min(most * docs, max(0, round(owed / size))) if size else round(docs * rate)
        owed -= take * size
        copies.append(take)
    return cells.assign(copies=copies)[["source", "size", "part", "docs", "copies"]]


def cell(parts: int) -> Column:
    """What decides a document's rate: its source and number of words. The hash of its id deals equal ones over ``parts``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return F.struct("source", size.alias("size"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"))


def plan_copies(cells: DataFrame, weights: tuple[float, ...], share: float, most: int) -> tuple[DataFrame, DataFrame]:
    """``cell, docs, copies`` for each different ``cell`` of the documents, and the sources' targets."""
    targets = saved(source_targets(cells.select("cell.*"), weights, share, float(most)), "targets")
    lengths = cells.select("cell.*").groupBy("source", "size", "part").agg(F.count("*").alias("docs"))
    taken = balance(lengths, targets, most=float(most)).groupBy("source").applyInPandas(
        lambda rows: whole_copies(rows, most), "source string, size long, part int, docs long, copies long")
    return taken.select(F.struct("source", "size", "part").alias("cell"), "docs", "copies"), targets


def deal_copies(rows: DataFrame, taken: DataFrame, *ties: Column) -> DataFrame:
    """``rows`` with their own ``copies``: the first ones of a cell, by hashed id, get one more."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", *ties)) - 1
    extra = F.when(F.col("rank") < F.col("copies") % F.col("docs"), 1).otherwise(0)
    return (rows.withColumn("rank", rank).join(taken, "cell")
            .withColumn("copies", F.floor(F.col("copies") / F.col("docs")) + extra).drop("rank", "docs"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
        parts: int = 32) -> DataFrame:
    """Copies to take of each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` is the number of words; a NULL text has none. NULL is a source like any
    other. A document of no words may be taken or not. Repeated rows each count.
    """
    cells = saved(docs.select("doc_id", cell(parts).alias("cell")), "sizes")
    taken, targets = plan_copies(cells, weights, share, most)
    return (deal_copies(cells, taken).select("doc_id", "cell.source", "cell.size", "copies").alias("d")
            .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", "copies"))


def take_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
                   parts: int = 32) -> DataFrame:
    """``docs`` as the mix takes them: each row left out, kept or repeated, at most ``most`` times.

    Rows travel whole, so NULL and repeated ids and columns of any name do no harm.
    ``docs`` is read twice and must give the same rows both times.
    """
    rows = docs.select("doc_id", cell(parts).alias("cell"), F.struct("*").alias("document"))
    taken, _ = plan_copies(saved(rows.select("cell"), "sizes"), weights, share, most)
    return (deal_copies(rows, taken, F.xxhash64("document.text")).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of each document, against its source's target."""
    return mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
