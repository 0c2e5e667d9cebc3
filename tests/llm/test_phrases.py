"""Collocations against brute-force counts, and filters that give their phrases back."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import phrase_filters as pf
from tidemark.llm import phrases


def brute_force(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    found, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                found.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        lines = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and inside(p, q) for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            lines.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, n, p.decode(), -a, l, r, sizes[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(lines)[:reported], 1)]
    return sorted(out)


def texts(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["the", "The", "red", "fox", "ran", "é", "x\x1cy", "fox.", "a,b", "\t", "", "end!\n", " "]
    return [(" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "de", None, ""])) for _ in range(count)]


def test_collocations_match_brute_force(spark, monkeypatch):
    rows = texts(1, 400) + [(None, "en"), ("", "de"), ("red fox " * 3000, "en")]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    for block, least, reported in ((phrases.BLOCK, 20, 2000), (64, 8, 15)):
        monkeypatch.setattr(phrases, "BLOCK", block)
        got = [tuple(r) for r in phrases.collocations(table, least, reported).collect()]
        assert sorted(got) == brute_force(rows, least, reported)


def test_no_words_give_no_rows(spark):
    schema = "text string, lang string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), (" . ", "en")], schema)).count() == 0


def test_filters_lose_nothing_and_add_up():
    draw = np.random.default_rng(5)
    for k in (1, 2, 5):
        words = draw.integers(0, 2**64, (k, 3000), np.uint64)[:, draw.integers(0, 3000, 9000)]
        entries, counts = pf.combined(pf.permuted(words), np.ones(9000, np.int64))
        want = Counter(map(tuple, words.T.tolist()))
        for bits in (5, 8, 13):
            rows = pf.packed(entries, counts, bits)
            parts = [pf.unpacked(k, bits, *row) for row in zip(*(rows[c] for c in ("slice", "fill", "rest", "counts")))]
            back = np.concatenate([e for e, _ in parts], axis=1)
            got = dict(zip(map(tuple, pf.restored(back).T.tolist()), np.concatenate([c for _, c in parts]).tolist()))
            assert got == want and len(counts) == len(want)


def test_phrases_that_share_a_head_stay_apart():
    entries = np.array([[7, 7, 7, 7, 1], [1, 2, 1, 2, 3]], np.uint64)
    got, counts = pf.combined(entries, np.array([1, 10, 100, 1000, 5]))
    assert dict(zip(map(tuple, got.T.tolist()), counts.tolist())) == {(1, 3): 5, (7, 1): 101, (7, 2): 1010}


def test_totals_of_places_lose_nothing():
    drawn = np.random.default_rng(3).integers(0, 2**32, 3000, np.uint32)[np.random.default_rng(4).integers(0, 3000, 9000)]
    found, counts = pf.totals(drawn, np.ones(9000, np.int64))
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(drawn.tolist())
    for bits in (5, 11, 16):
        rows = pf.packed_totals(found, counts, bits)
        parts = [pf.unpacked_totals(bits, *row) for row in zip(*(rows[c] for c in ("slice", "fill", "rest", "counts")))]
        assert np.concatenate([p for p, _ in parts]).tolist() == found.tolist()
        assert np.concatenate([c for _, c in parts]).tolist() == counts.tolist()


def test_rare_pairs_are_not_counted_in_full(spark, monkeypatch):
    draw = random.Random(2)
    words = [f"w{k}" for k in range(200)]
    rows = [(" ".join(["red fox", *draw.choices(words, k=200)]), "en") for _ in range(100)]
    ids = phrases.encoded(spark.createDataFrame(rows, "text string, lang string"), 0).where("lang is not null")
    single = phrases.frequent_phrases(ids, 1, 5, None, 50)
    monkeypatch.setattr(phrases, "HELD_PLACES", 500)
    marks = phrases.likely_phrases(ids, 2, 5, phrases.marked(single.select("place")), 50)
    assert single.count() > 150 and np.unpackbits(np.frombuffer(marks.value, np.uint8)).sum() == 1
