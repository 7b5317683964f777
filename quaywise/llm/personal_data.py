"""Personal data in texts: candidate spans judged by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card numbers (with their check
digit) and phone numbers. Looser generators propose many more, overlapping spans. The
trees learn from the corpus how digits and separators are arranged in true numbers:
those the strict patterns confirm, the same phone numbers written without their country
code or with other separators, and those that a check digit or a word before them
confirms. A span of valid structure that no strict pattern found is added where its
score passes a threshold calibrated for precision. Everything is a column expression; spans are code points, end exclusive.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.boosting import fit_trees, precise_margin
from quaywise.llm.outliers import let
from quaywise.llm.shared import read_documents, saved

KINDS = ("email", "ip", "card", "phone")
CUES = r"(?i)(tel|phone|fon|call|mobil|fax|mail|contact|card|visa|credit|karte|carte|tarjeta|ip|host|server|address)"
# Runs of these patterns are read by single character classes, which never exhaust the regex engine's stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+\x01-]))[A-Za-z0-9._%+\x01-]++@(?=[A-Za-z0-9-]++\.)[A-Za-z0-9.-]++"
LONE_DOT = r"\.(?![A-Za-z0-9-])|(?<![A-Za-z0-9-])\."
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9 -]++"
LONE_SEPARATOR = r"[ -](?![0-9])|(?<![0-9])[ -]"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NUMBER = r"[+(]?[0-9][0-9 ().-]{5,}[0-9]"
COUNTRY_CODE = r"^\+[0-9]{1,3}(?=[ .(-])[ .-]*"
GROUPED = r"^[+(]*[0-9]{1,4}([ ().-]{1,3}[0-9]{2,5}){2,}$"
DATE = r"\b((19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2}|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](19|20)[0-9]{2})\b"
ADDRESS = r"(?<![^\s@])[^\s@]++@[^\s@]++"


def running_sum(values: Column) -> Column:
    """0, then the sums of the first 1, 2, ... values; in slices, as each step copies what it has.

    ``values`` is used several times, so it should be a column or a variable.
    """
    def sums(x: Column, zero: Column) -> Column:
        return F.aggregate(x, F.array(zero), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))

    size = 128
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
                         lambda i: sums(F.slice(values, i * size + 1, size), F.lit(0)))
    joined = let(slices, lambda parts: let(
        sums(F.transform(parts, lambda p: F.element_at(p, -1)), F.lit(0)),
        lambda before: F.flatten(F.transform(parts, lambda p, i: F.transform(
            F.slice(p, 2, F.size(p) - 1), lambda v: v + before[i])))))
    return F.concat(F.array(F.lit(0)), joined)


def matches(text: Column, pattern: str, looks: Column) -> Column:
    """All matches as ``(start, end, found)``, leftmost first and not overlapping; none unless ``looks``."""
    def place(text: Column, found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        lengths = F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), lambda z: F.array(
            F.length(z["gap"]), F.coalesce(F.length(z["hit"]), F.lit(0)))))
        return let(let(lengths, running_sum), lambda at: F.transform(found, lambda hit, i: F.struct(
            at[2 * i + 1].alias("start"), at[2 * i + 2].alias("end"), hit.alias("found"))))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(looks, let(text, lambda text: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, place(text, found)).otherwise(none)))).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, digit sums added: divisible by ten."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: let(
        d.cast("int") * (i % 2 + 1), lambda v: v - F.when(v > 9, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda acc, v: acc + v) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Confirmed spans of all kinds: ``array<(start, kind, end)>`` in order; ``kind`` indexes ``KINDS``."""
    has_digit = text.rlike("[0-9]")
    at_sign = text.contains("@")
    plain = F.when(at_sign, F.regexp_replace(F.translate(text, "\x01", " "), LONE_DOT, "\x01"))
    emails = matches(plain, EMAIL, at_sign)
    ips = F.filter(matches(text, IP, has_digit & text.rlike(IP)), lambda m: F.forall(
        F.split(m["found"], "[.]"), lambda part: part.cast("double") <= 255))
    # Fourteen digits in a row, each after at most one separator, are rare; only such texts are rewritten.
    long_run = has_digit & text.rlike("[0-9]" + "[ -]?[0-9]" * 13)
    cards = F.filter(matches(F.when(long_run, F.regexp_replace(text, LONE_SEPARATOR, "\n")), CARD, long_run), lambda m: let(
        _digits(m["found"]), lambda d: F.length(d).between(14, 19) & passes_luhn(F.when(F.length(d) <= 19, d))))
    phones = F.filter(matches(text, PHONE, text.contains("+")), lambda m: F.length(_digits(m["found"])).between(10, 15))

    def named(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return F.sort_array(F.concat(*(named(kind, found) for kind, found in enumerate((emails, ips, cards, phones)))))


def shape(found: Column) -> Column:
    """What the trees see of a candidate: its kind, and how its digits and separators are arranged."""
    def count(characters: str) -> Column:
        return F.length(found) - F.length(F.translate(found, characters, ""))

    n = F.length(_digits(found))
    kind = F.when(found.contains("@"), 0).when(found.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), 1).when(n >= 14, 2).otherwise(3)
    return F.array(kind, F.least(n, F.lit(25)), F.least(F.length(found), F.lit(60)), F.least(count("."), F.lit(6)), count(" "), count("-"),
                   found.contains("(").cast("int"), F.length(F.regexp_extract(found, "^[+(]*([0-9]*)", 1)),
                   F.length(F.regexp_extract(found, "([0-9]*)$", 1)))


def other_spellings(phone: Column) -> Column:
    """A phone number without its country code, and that without brackets or with one separator throughout."""
    return let(F.regexp_replace(phone, COUNTRY_CODE, ""), lambda local: let(F.translate(local, "()", ""), lambda bare: F.array_distinct(
        F.array(local, bare, F.regexp_replace(bare, "[ .]+", "-"), F.regexp_replace(bare, "[ -]+", ".")))))


def candidate_spans(text: Column) -> Column:
    """Proposed spans ``(start, kind, end, features, valid, cue, others)`` from loose patterns.

    ``valid`` spans stand alone and have the structure of a card or phone number; addresses
    of valid structure are all found by the strict patterns. ``others`` are the features of
    other spellings of a number with a plus sign.
    """
    def describe(m: Column) -> Column:
        found, start, end = m["found"], m["start"], m["end"]
        before = F.substring(text, F.greatest(start - 15, F.lit(1)), F.least(start, F.lit(16)))
        alone = ~before.rlike(r"[\p{L}0-9]$") & ~F.substring(text, end + 1, F.lit(1)).rlike(r"[\p{L}0-9]")
        cue = before.rlike(CUES)

        def finish(features: Column) -> Column:
            n = features[1]
            card = (features[0] == 2) & (n <= 19) & passes_luhn(F.when((features[0] == 2) & (n <= 19), _digits(found)))
            phone = (features[0] == 3) & (n >= 10) & (found.rlike(GROUPED) | cue) & ~found.rlike(DATE)
            return F.struct(start.alias("start"), features[0].alias("kind"), end.alias("end"), features.alias("features"),
                            (alone & (F.coalesce(card, F.lit(False)) | phone)).alias("valid"), cue.alias("cue"),
                            F.when(found.startswith("+"), F.transform(other_spellings(found), shape))
                            .otherwise(F.array().cast("array<array<int>>")).alias("others"))
        return let(shape(found), finish)

    numbers = matches(text, NUMBER, text.rlike(r"[0-9][0-9 ().-]{5}"))
    return F.transform(F.concat(numbers, matches(text, ADDRESS, text.contains("@"))), describe)


def fit_candidates(found: DataFrame, most: int = 5000, precision: float = 0.97) -> str | None:
    """SQL condition on a candidate ``c`` that holds where its score passes its kind's threshold.

    A candidate counts as true if a strict span of its kind overlaps it, or if it is valid
    and has a check digit or a telling word before it. Other spellings of confirmed phone
    numbers count as true too. Valid candidates without such evidence may be either: they
    count as false only where the true ones of the same features are less than a twentieth
    as many. Equal feature vectors are counted first, and at most ``most`` different ones are
    learned from. The thresholds are set on the half of the vectors that the trees did not see.
    """
    strict = F.exists("strict", lambda s: (s["kind"] == F.col("c.kind")) & (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start")))
    true = strict | F.col("c.valid") & ((F.col("c.kind") == 2) | F.col("c.cue"))
    own = F.struct(F.col("c.features").alias("x"), F.when(true, 1).when(~F.col("c.valid"), 0).alias("y"))
    others = F.transform(F.when(strict, F.col("c.others")).otherwise(F.array().cast("array<array<int>>")),
                         lambda x: F.struct(x.alias("x"), F.lit(1).alias("y")))
    seen = (found.where(F.size("candidates") > 0).select("strict", F.explode("candidates").alias("c"))
            .select(F.explode(F.concat(F.array(own), others)).alias("e")).groupBy("e.x")
            .agg(F.count_if(F.col("e.y") == 1).alias("yes"), F.count_if(F.col("e.y") == 0).alias("no"),
                 F.count_if(F.col("e.y").isNull()).alias("open"))
            .select("x", "yes", (F.col("no") + F.when(F.col("yes") * 20 < F.col("open"), F.col("open")).otherwise(0)).alias("no"))
            .orderBy(F.xxhash64("x"), "x").limit(most).collect())
    if not seen:
        return None
    x = np.array([row["x"] for row in seen for _ in range(2)])
    y = np.array([1.0, 0.0] * len(seen))
    weight = np.array([v for row in seen for v in (row["yes"], row["no"])], float)
    learns = np.arange(len(x)) // 2 % 2 == 0
    model = fit_trees(x[learns], y[learns], np.minimum(weight[learns], 1000))
    margin = model.margins(x)
    limits = [precise_margin(margin[rows], y[rows], weight[rows], precision) for kind in range(len(KINDS))
              for rows in [~learns & (x[:, 0] == kind)]]
    passed = " or ".join(f"(c.kind = {kind} and ({model.sql('c.features')}) >= {limit:.6f}D)"
                         for kind, limit in enumerate(limits) if math.isfinite(limit))
    return passed or None


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``strict`` and ``spans``: confirmed spans, and these with the added ones.

    NULL and empty texts have no spans. Each row is handled by itself, so NULL or
    repeated ids and repeated rows do no harm. An added span never overlaps a strict one.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(docs.select(*keep, strict_spans(text).alias("strict"), candidate_spans(text).alias("candidates")), "spans")
    condition = fit_candidates(found)
    if condition is None:
        return found.select(*keep, "strict", F.col("strict").alias("spans"))
    likely = F.expr(f"filter(candidates, c -> {condition})")
    new = F.filter(likely, lambda c: c["valid"] & ~F.exists("strict", lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"])))
    added = F.transform(new, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.select(*keep, "strict", F.when(F.size("candidates") == 0, F.col("strict")).otherwise(
        F.sort_array(F.concat("strict", added))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def running_maximum(values: Column) -> Column:
    """Each value's greatest predecessor or itself, found by looking back 1, 2, 4 ... places."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, values, lambda most, k: F.transform(
        most, lambda v, i: F.greatest(v, F.get(most, i - F.pow(F.lit(2), k).cast("int")))))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names it."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))

    def rebuild(letters: Column) -> Column:
        reach = let(running_maximum(F.transform(spans, lambda s: s["end"])), lambda ends: F.transform(
            ends, lambda end, i: F.coalesce(F.get(ends, i - 1), F.lit(0))))
        pieces = F.transform(F.arrays_zip(spans.alias("s"), reach.alias("from")), lambda z: F.concat(
            F.array_join(F.slice(letters, z["from"] + 1, F.greatest(z["s"]["start"] - z["from"], F.lit(0))), ""),
            F.when(z["s"]["start"] >= z["from"], names[z["s"]["kind"]]).otherwise("")))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), F.array_join(F.slice(letters, last + 1, F.size(letters)), ""))

    return F.when(F.size(spans) == 0, text).otherwise(let(F.split(text, ""), rebuild))


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: confirmed spans per kind, and all spans."""
    found = find_personal_data(read_documents(spark, tables_dir))
    counts = [F.expr(f"size(filter(strict, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
