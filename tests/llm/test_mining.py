"""Phrases, neighbours and spelling variants against brute force, on rows the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import odd_documents
from pyspark.sql import functions as F

from quaywise.llm import neighbours, phrases, spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_phrases(rows, top, longest, least):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*(found[i:] for i in range(k))))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rated = []
        for p, a in chosen.items():
            around = [b for q, b in chosen.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not around or 100 * max(around) < 50 * a:
                score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, longest):
    rng = random.Random(11)
    words = "New York city the of É é\xa0x a\x1cb THE Of un très".split(" ") + ["x\ty", "end.", "a,b", "\r\n"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(80))), rng.choice(["en", "", None, "und"])) for i in range(120)]
    rows += [(5, None, "en"), (None, rows[0][1], "en"), rows[3], rows[3], (200, "New York city " * 500, "en"), (201, "a a a a a", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=25, longest=longest, least=5).collect())
    assert got and got == brute_phrases([r[1:] for r in rows], 25, longest, 5)


def test_shared_first_fingerprints_are_told_apart():
    found = np.array([[7, 1], [7, 2], [9, 1], [7, 1], [7, 2], [7, 2]], np.uint64)
    assert sorted(map(tuple, phrases.tally(found, np.arange(6)).to_pandas().to_numpy().tolist())) == [
        (7, 1, 2, 0, 3), (7, 2, 3, 1, 5), (9, 1, 1, 2, 2)]


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_987, 987_654_321_988, 998_877_665_544_332
    rows = [("en", 2, "a b", a), ("en", 1, "a", left), ("en", 1, "b", right)]
    got = phrases.cut_scores(spark.createDataFrame(rows, "lang string, size int, phrase string, a long")).first()
    assert got.score == 10 ** 6 * a * a // (left * right)


def brute_spellings(counts, times=5):
    near = defaultdict(set)
    for a in counts:
        for b in counts:
            if a != b and abs(len(a) - len(b)) <= 1:
                short, long = sorted((a, b), key=len)
                same = sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else any(
                    long[:i] + long[i + 1:] == short for i in range(len(long)))
                if same:
                    near[a].add(b)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * n:
            form[word] = best
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(out, key=str)


def test_spelling_groups_equal_brute_force(spark):
    rng, counts = random.Random(12), {}
    for _ in range(25):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 12)))
        for _ in range(20):
            i, how = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:i] + ("" if how == 0 else rng.choice("abé")) + word[i + (how != 1):]
            if len(word) >= 6:
                counts[word] = 5 * 5 ** rng.randrange(6)
    rows = [(w, n - 2) for w, n in counts.items()] + [(w, 2) for w in counts] + [(None, 9), ("short", 99), ("rarely", 4)]
    got = spelling.spelling_groups(spark.createDataFrame(rows, "word string, n long"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_spellings(counts)


def test_words_keep_letters_beyond_ascii_as_they_are(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE École it's ab×c"), (None, None), (None, "Ab aB")], "doc_id long, text string")
    assert {(r.doc_id, r.word, r.n) for r in spelling.words_by_document(docs).collect()} == {
        (1, "École", 2), (1, "it", 1), (1, "s", 1), (1, "ab×c", 1), (None, "ab", 2)}


def near_points(rng, n, width=24):
    centres = rng.normal(size=(12, width))
    return centres[rng.integers(0, 12, n)] + 0.4 * rng.normal(size=(n, width))


def test_neighbours_meet_the_recall_with_exact_scores(spark):
    rng = np.random.default_rng(13)
    x = near_points(rng, 3000)
    x[100:160] = x[100]  # equal vectors, queries among them
    x[200] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (3000, None), (3100, [float("nan")] * 24), (3200, []), (3300, [1.0, None]), (None, x[0].tolist()), (3400, [1.0, 2.0]), (3401, [1.0, 2.5])]
    got = defaultdict(list)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(got) == {*range(0, 3000, 100), 3400} - {200}
    assert got.pop(3400) == [(1, 3401, 0.5)]
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), far)) if i not in (query, 200)][:10]
        assert [f[0] for f in found] == list(range(1, 11)) and [f[2] for f in found] == pytest.approx([far[f[1]] for f in found], rel=1e-12)
        hits += len({f[1] for f in found} & set(order))
    assert hits >= 0.9 * 10 * len(got)
    assert [f[1] for f in got[100]] == list(range(101, 111))


def test_crowded_cells_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    x = near_points(np.random.default_rng(14), 300)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    every = neighbours.everywhere(table)
    got = neighbours.search_cells(every, every, 3).orderBy("query_id", "rank").collect()
    far = ((x[:, None] - x[None]) ** 2).sum(2)
    np.fill_diagonal(far, np.inf)
    assert [r.vec_id for r in got] == np.argsort(far, 1)[:, :3].ravel().tolist()


def test_odd_and_empty_tables(spark):
    for docs in (odd_documents(spark), odd_documents(spark, [])):
        got = phrases.collocations(docs, least=2).collect()
        groups = spelling.spelling_groups(spelling.words_by_document(docs), least=1).collect()
        assert bool(got) == bool(groups) == (not docs.isEmpty())
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, score string")
    assert neighbours.nearest_neighbours(empty, F.lit(True)).collect() == []
