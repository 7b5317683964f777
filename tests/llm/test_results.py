"""Results against brute force, exact round trips and held-out accuracy, on rows the tests make up or small tables."""

from __future__ import annotations

import os
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quaywise.llm import (boosting, byte_pairs, id_coder, language, links, mixing, near_texts, outliers, personal_data,
                          quality, sharding, token_files, vectors)
from quaywise.session import shared_work_dir

WORDS = [a + b for a in "ka lo mi ne ru sa to vi".split() for b in "bar den fol gim hut jas".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")


def test_byte_pairs_equal_the_library():
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY), "rb").read()
    ranks = byte_pairs.read_ranks(vocabulary)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for text in ["", "aaaaaaaaaaaaaaaa" * 50, "don't  stop 👩‍🚀 naïve\r\n", *("".join(rng.choice("ab é\n1,") for _ in range(300)) for _ in range(20))]:
        cache = byte_pairs.PieceCache(vocabulary)
        ids = b"".join(cache[p] for p in byte_pairs.regex.findall(byte_pairs.SPLIT_PATTERN, text))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_id_coder_round_trip_and_checksum():
    rng = np.random.default_rng(2)
    for ids in ([], [65535], np.zeros(5000, int), rng.integers(0, 65536, 7001), rng.zipf(1.4, 9000) % 49408):
        assert id_coder.decode(id_coder.encode(np.array(ids, int))).tolist() == list(ids)
    coded = bytearray(id_coder.encode(rng.integers(0, 1000, 3000)))
    coded[-20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode(bytes(coded))


def test_token_files_equal_the_library(spark, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    library.encode_special_tokens = True
    docs = sorted(token_files.read_documents(spark, sf001).select("doc_id", "text").collect())
    got = sorted(token_files.write_and_read_documents(spark, sf001).collect())
    start = 0
    for doc, row, encoded in zip(docs, got, library.encode_batch([d.text or "" for d in docs], add_special_tokens=False), strict=True):
        ids = np.array([*encoded.ids, 1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), token_files.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_split_on_the_white_space_of_the_vocabulary(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    texts = ["a\x1cb", "\x1d", "one \x1e two\x1f\u2003three\x85four", "plain text"]
    path = f"{shared_work_dir(spark)}/tests/{uuid.uuid4().hex}"
    token_files.write_tokens(frame(spark, texts), path, os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    got = {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in token_files.read_tokens(spark, path).collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_shards_are_equal_and_keep_copies_together(spark):
    rng = random.Random(3)
    docs = frame(spark, [sentence(rng, rng.randint(1, 60)) for _ in range(600)] + ["one text"] * 5)
    rows = sharding.into_shards(docs, 6).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert len({r.shard for r in rows if r.text == "one text"}) == 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(6))


def test_mix_meets_its_targets(spark, sf001):
    rows = mixing.mix(mixing.read_documents(spark, sf001)).collect()
    assert all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) / own[0].target - 1) < 0.02
    assert abs(sum({r.source: r.target for r in rows}.values()) / (1.5 * sum(r["size"] for r in rows)) - 1) < 1e-6


def test_quality_and_language_on_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.score_documents(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.95
    truth = {r.doc_id: r.lang for r in language.read_documents(spark, sf001).collect()}
    rows = [r for r in language.identify_documents(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97


def test_every_language_is_learned_from_a_table_sorted_by_language(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(8)
    rows = [(lang, " ".join(rng.choice(words) for _ in range(12))) for lang, n, words in
            (("aa", 100, WORDS[:16]), ("bb", 100, WORDS[16:32]), ("cc", 30, WORDS[32:])) for _ in range(n)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit_languages(docs)).collect()}
    assert [got[i] for i in range(len(rows))] == [lang for lang, _ in rows]
    kept = language.last_fifths(np.array([0] * 10 + [1] * 3 + [2]))
    assert np.flatnonzero(kept).tolist() == [8, 9, 12]


def components_of(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 80) for _ in range(40)]
    for base in range(0, 12):
        for _ in range(4):
            words = texts[base].split()
            words[rng.randrange(80)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], "too short", "too short", ""]
    sets = [set(near_texts.shingles(t).tolist()) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and len(a & b) >= 0.8 * len(a | b)]
    roots = components_of(len(texts), pairs)
    got = {r.doc_id: (r.n_links, r.component_id) for r in near_texts.link_texts(frame(spark, texts)).collect()}
    assert got == {i: (sum(i in p for p in pairs), roots[i]) for i in range(len(texts))}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 24))
    near = np.concatenate([base, base[:20] + 0.04 * rng.normal(size=(20, 24)), base[:5] * 3, base[:3]])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    pairs = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.95)) if i < j]
    roots = components_of(len(near), pairs)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*near.tolist(), *odd])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (sum(i in p for p in pairs), roots[i] if i < len(near) else i) for i in range(len(rows))}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 99)], "id long, reached long")
    assert {r.id: r.component for r in links.components(edges, "chain").collect()} == {i: 0 for i in range(1, 41)} | {100: 99}


def test_counts_of_the_quality_rules(spark):
    phrase = "a b c d e f g h i"
    texts = [f"{phrase}\n{phrase}\nx #*\n\n", "One *two* <three>", phrase + " " + phrase]
    rows = {r.doc_id: r for r in outliers.text_statistics(frame(spark, texts)).collect()}
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for _, r in sorted(rows.items())] == [
        (20, 21, 2, 1, 18), (3, 15, 4, 0, 0), (18, 18, 0, 0, 18)]


def symbol_texts(rng, clean, junk):
    """Made-up texts, the last ones with a symbol after every word."""
    texts = [sentence(rng, 100) for _ in range(clean + junk)]
    return texts[:clean] + [t.replace(" ", "# ") for t in texts[clean:]]


@pytest.mark.parametrize("clean", [290, 180])
def test_texts_with_many_symbols_are_outliers(spark, clean):
    docs = frame(spark, symbol_texts(random.Random(9), clean, 10))
    kept = {r.doc_id: r.kept for r in outliers.judge(docs).collect()}
    assert sum(kept[i] for i in range(clean)) >= clean - 3 and not any(kept[i] for i in range(clean, clean + 10))


def test_a_few_texts_of_another_language_are_measured_against_all(spark):
    docs = frame(spark, symbol_texts(random.Random(9), 290, 10)).withColumn("lang", F.expr("if(doc_id >= 280, 'xx', 'en')"))
    kept = {r.doc_id: r.kept for r in outliers.judge(docs).collect()}
    assert sum(kept[i] for i in range(290)) >= 287 and not any(kept[i] for i in range(290, 300))


def test_personal_data_spans_and_redaction(spark):
    # Addresses and numbers are made up.
    texts = ["a@b.c_d@e.f x..y@z.q.r.  @a.b q@.x q@x..y", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111  12 4111  1111",
             "é +1 (523) 555-7040. +44.20.7946.0958) ++1 222", " ".join(f"u{i}@m.com" for i in range(300)), "9" * 20_000, "x@a" + ".a" * 9000]
    strict = personal_data.F.col("strict")
    found = {r.doc_id: r for r in frame(spark, texts).select("doc_id", "text", personal_data.strict_spans(personal_data.F.col("text")).alias("strict"))
             .withColumn("clean", personal_data.redact(personal_data.F.col("text"), strict)).collect()}
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    for i in (0, 4, 6):
        assert [(s.start, s.end) for s in found[i].strict] == [m.span() for m in re.finditer(email, texts[i])]
        assert found[i].clean == re.sub(email, "<EMAIL>", texts[i])
    assert [(s.kind, s.start, s.end) for s in found[1].strict] == [(1, 0, 7), (1, 8, 15)]
    assert found[2].clean == "<CARD>  12 4111  1111" and found[5].strict == []
    assert found[3].clean == "é <PHONE>. <PHONE>) ++1 222"


def test_phone_numbers_in_looser_formats_are_added(spark):
    # Numbers and tokens are made up.
    rng = random.Random(10)
    texts = [f"{sentence(rng, 6)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {sentence(rng, 3)}" for _ in range(100)]
    texts += [f"{sentence(rng, 6)} {rng.getrandbits(256):064x} {sentence(rng, 3)}" for _ in range(100)]
    loose = ["(017) 555-7713", "017-555-7713", "017.555.7713", "017 555-7713"]
    plain = ["2024-01-15 10", "1712345678", "1990-1995", "978-3-16-148410-0", "1.2.3-20240115"]
    first = len(texts)
    texts += [f"seen {number} there" for number in loose + plain]
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    for i, number in enumerate(loose + plain, first):
        assert not found[i].strict
        assert [(s.kind, s.start, s.end) for s in found[i].spans] == ([(3, 5, 5 + len(number))] if number in loose else []), number


def test_boosted_trees_and_their_sql_agree(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 9, (500, 3))
    model = boosting.fit_trees(x, (x[:, 0] > 4).astype(float), np.ones(500))
    rows = spark.createDataFrame([(r,) for r in x[:50].tolist()], "f array<int>").selectExpr(model.sql("f")).collect()
    assert np.allclose([r[0] for r in rows], model.margins(x[:50]), atol=1e-4)
    assert ((model.margins(x) > 0) == (x[:, 0] > 4)).all()


def test_overlap_equals_set_arithmetic_however_the_hashes_are_cut():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, (1 << 64) - 1, 60, dtype=np.uint64)
    for most in (1 << 20, 50, 7):
        left, right = ([np.unique(rng.choice(pool, rng.integers(1, 60))) for _ in range(n)] for n in (8, 5))
        expected = [[len({*a} & {*b}) >= 0.5 * len({*a} | {*b}) for b in right] for a in left]
        got = near_texts.overlap([x.tobytes() for x in left], [x.tobytes() for x in right], 0.5, most)
        assert got.tolist() == expected


def test_redaction_covers_any_number_of_overlapping_spans(spark):
    # Made-up address and numbers.
    text = "write to " + ".".join(["10.1.2.3"] * 10) + ".john.smith.2.2.2.2@example.com today"
    found = personal_data.find_personal_data(frame(spark, [text]), keep=("doc_id", "text"))
    redacted = found.select(personal_data.redact(found.text, found.spans)).first()[0]
    assert redacted == "write to <EMAIL> today"

    rng, rows = random.Random(8), []
    for n in range(40):
        starts = sorted(rng.randrange(300) for _ in range(rng.randrange(60)))
        rows.append(("".join(rng.choice("abcdé ") for _ in range(330)), [(a, rng.randrange(4), a + rng.randrange(1, 30)) for a in starts]))

    def brute(text, spans):
        out, reach = [], 0
        for start, kind, end in spans:
            if start >= reach:
                out += [text[reach:start], f"<{personal_data.KINDS[kind].upper()}>"]
            reach = max(reach, end)
        return "".join([*out, text[reach:]])

    table = spark.createDataFrame(rows, "text string, spans array<struct<start:int,kind:int,end:int>>")
    got = table.select("text", "spans", personal_data.redact(table.text, table.spans).alias("r")).collect()
    assert [r.r for r in got] == [brute(r.text, r.spans) for r in got]


def test_number_signs_are_no_letters():
    assert not language.subword_counts("½ ² 12 ③").any() and language.subword_counts("12 ß").any()


def test_words_are_encoded_by_pieces_as_the_vocabulary_cuts_them():
    table = token_files.WordIds(open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8").read())
    table.learn(set(table.split("Thistle. thistle, THISTLE!")))
    assert set(table) == {"thistle", ".", ",", "!"}
    letters = "abzIT'sSdreELVmtl019 \t\n\r.,;!-_\"<|>/²½ªµßÉéñÿ×÷ŒİıΣς–“…\x1c\x85\xa0​́漢ЖŸ\xad\x7f\x00"  # made up for the test
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters[:draw.choice((20, 48, 99))], k=draw.randrange(40))) for _ in range(3000)]
    texts += ["", "<|endoftext|> </w> it's IT'S ''s", "'S'T'RE'Ve'LL'x"]
    words = [table.split(text) for text in texts]
    table.learn(set().union(*words))
    for text, parts in zip(texts, words):
        ids = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(map(table.__getitem__, parts)) == np.array(ids, "<u2").tobytes(), repr(text)


def test_texts_are_encoded_together_as_the_library_encodes_each():
    table = token_files.WordIds(open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8").read(), most=300)
    letters = "abzIT'sSdreELVmtl019 \t\n\r.,;!-_\"<|>/Éßñÿ²½ªµ×÷ŒİıΣς–“…\x1c\x85\xa0漢ЖŸ\x7f\x00\x01"  # made up for the test
    draw = random.Random(6)
    texts = ["".join(draw.choices(letters[:draw.choice((20, 36, 99))], k=draw.randrange(40))) for _ in range(2000)]
    texts += [None, "", "'", "x'", "it's IT'S ''s 'r", "'S'T'RE'Ve'LL'x", "\x00 \x01"]
    for some in (texts[:5], texts[-7:], texts[-1:], texts):
        expected = [[*e.ids, 1] for e in table.tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in table.encode_all(pa.array(some), 1)] == expected
