"""Quality rules by robust outliers: minimum covariance determinant per language and source.

Every text becomes a small vector of transformed statistics. For each language and
source the centre and covariance of the most concentrated three quarters of its texts
are estimated by repeated concentration steps: measure all distances, keep the nearest
share, estimate again. Texts too far from their group's centre by Mahalanobis distance
are rejected. Junk can not shift the estimates, as it falls outside the kept share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.shared import WORD_PATTERN, read_documents, saved

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIZE = 5  # statistics per text
FLOOR = 0.05  # smallest standard deviation of a statistic, so that constant ones do no harm
KEPT_SHARE = 0.75
# Covariance of the nearest 75% of normal points in five dimensions, against that of all.
CONSISTENCY = 1.41
# Chi-square distribution with five degrees of freedom: its median, and what one in a thousand exceeds.
MIDDLE, RARE = 4.351, 20.515


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside windows of eight words that occur more than once in the text."""
    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) & (i > 0) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))),
            lambda x: x["i"])))
        ends = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda acc, at: F.struct(
            (at + window).alias("end"), (acc["n"] + at + window - F.greatest(at, acc["end"])).alias("n")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(ends["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1),
                                                lambda i: F.xxhash64(F.slice(h, i, window))))
    return F.when(F.size(words) > window, let(windows, covered)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the counts the rules use; a NULL text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    repeats = let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", repeats.alias("r"),
        (F.length(text) - _count_of(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"), _count_of(text, UPPER_CASE).alias("n_upper"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", F.col("r.n_words").cast("long").alias("n_words"),
             F.col("r.n_repeat_words").cast("long").alias("n_repeat_words")).drop("r")


def statistics_vector() -> list[Column]:
    """Word length, and the shares of symbols, capitals, repeated lines and repeated words.

    Each is smoothed towards an ordinary text, so that few words do not make an outlier,
    and transformed to have about the same spread whatever its level.
    """
    return [F.log((F.col("word_chars") + 300) / (F.col("n_words") + 50)),
            F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 300)),
            F.sqrt(F.col("n_upper") / (F.col("word_chars") + 300)),
            F.sqrt(F.col("n_dup_lines") / (F.col("n_words") + 50)),
            F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 50))]


def group_keys(stats: DataFrame, least: int) -> DataFrame:
    """``lang, source, grp``: groups of fewer than ``least`` texts join those of their language,
    then those of all languages; what is still smaller is measured against ``all`` texts."""
    counts = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < least, F.col("n"))
    pooled = counts.withColumn("pool", F.when(F.col("n") < least, F.sum(small).over(Window.partitionBy("lang"))))
    rest = F.when(F.col("pool") < least, F.col("n"))
    pooled = pooled.withColumn("rest", F.when(F.col("pool") < least, F.sum(rest).over(Window.partitionBy())))
    return pooled.select("lang", "source", F.when(F.col("n") >= least, F.to_json(F.struct("lang", "source")))
                         .when(F.col("pool") >= least, F.to_json(F.struct("lang")))
                         .when(F.col("rest") >= least, F.lit("rest")).otherwise(F.lit("all")).alias("grp"))


def squared_distance() -> Column:
    """Mahalanobis distance of ``v`` from ``centre``, solving with the Cholesky factor ``root``."""
    y: list[Column] = []
    for i in range(SIZE):
        rest = F.col("v")[i] - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("root")[i * SIZE + j] * y[j]
        y.append(rest / F.col("root")[i * SIZE + i])
    return sum((c * c for c in y[1:]), y[0] * y[0])


def estimate(rows: DataFrame) -> DataFrame:
    """``grp, centre, root`` from the vectors ``v``: mean, and Cholesky factor of the covariance."""
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    moments = rows.groupBy("grp").agg(
        F.array(*(F.avg(F.col("v")[i]) for i in range(SIZE))).alias("centre"),
        *(F.covar_pop(F.col("v")[i], F.col("v")[j]).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:
        value = F.col(f"c{i}{j}") * CONSISTENCY + (FLOOR ** 2 if i == j else 0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(FLOOR ** 2 / 4))) if i == j else value / F.col(f"l{j}{j}"))
    root = F.array(*(F.col(f"l{i}{j}") if j <= i else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)))
    return moments.select("grp", "centre", root.alias("root"))


def concentrate(rows: DataFrame, steps: int) -> DataFrame:
    """Minimum-covariance-determinant estimates per group, starting from medians and quartiles."""
    quartiles = rows.groupBy("grp").agg(*(F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(SIZE)))
    spread = [F.sqrt(((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35) ** 2 + FLOOR ** 2) for i in range(SIZE)]
    model = saved(quartiles.select(
        "grp", F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("centre"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE))).alias("root")), "centres")
    for _ in range(steps):
        measured = rows.join(model, "grp").select("grp", "v", squared_distance().alias("d"))
        limits = saved(measured.groupBy("grp").agg(F.percentile_approx("d", KEPT_SHARE).alias("limit")), "limits")
        model = saved(estimate(measured.join(limits, "grp").where("d <= limit")), "centres")
    return model


def widen(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``model`` with larger covariances where a group's median distance is above that of normal points.

    It is never made narrower: groups that spread less than ``FLOOR`` are measured by that.
    """
    middle = rows.join(model, "grp").groupBy("grp").agg(F.percentile_approx(squared_distance(), 0.5).alias("middle"))
    factor = F.sqrt(F.greatest(F.col("middle") / MIDDLE, F.lit(1.0)))
    return saved(model.join(middle, "grp").select("grp", "centre", F.transform("root", lambda r: r * factor).alias("root")), "centres")


def judge(docs: DataFrame, farthest: float = RARE ** 0.5, least: int = 200, steps: int = 4) -> DataFrame:
    """Counts of each text with ``base_failed``, ``distance`` and ``kept``.

    Fixed rules reject texts of fewer than 20 words and texts of which more than 30% is
    repeated; the rest is rejected beyond ``farthest`` standard deviations from its
    group's centre, by default where one in a thousand normal points would lie. NULL languages
    and sources form groups of their own. Texts left over in groups of fewer than ``least`` are
    measured against the estimates of all texts together. Repeated rows each count.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = saved(text_statistics(docs).withColumn("base_failed", failed)
                  .withColumn("v", F.array(*statistics_vector())), "statistics")
    groups = saved(group_keys(stats.where(~F.col("base_failed")), least), "groups")
    same = F.col("s.lang").eqNullSafe(F.col("g.lang")) & F.col("s.source").eqNullSafe(F.col("g.source"))
    grouped = stats.alias("s").join(groups.alias("g"), same, "left").select("s.*", "g.grp")
    learned = grouped.where(~F.col("base_failed")).select("grp", "v")
    if not groups.where("grp = 'all'").isEmpty():
        learned = learned.where("grp != 'all'").unionByName(learned.withColumn("grp", F.lit("all")))
    model = widen(learned, concentrate(learned, steps))
    return (grouped.join(model, "grp", "left").withColumn("distance", F.sqrt(squared_distance()))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest))
            .drop("grp", "v", "centre", "root"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return judge(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
