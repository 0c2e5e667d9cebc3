"""Corpus operators against brute force, exact round trips and small rows with odd values."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat_tree, decontaminate, language, license_scan, mixing, quality, secret_scan, token_counts
from tidemark.llm.common import shingles
from tidemark.llm.embedding_copies import embedding_copies, linked_pairs
from tidemark.llm.graph import components
from tidemark.llm.near_copies import band_keys, layout, near_copies

DOCS = "doc_id long, text string"


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(count)]


def smallest_reachable(ids, links) -> dict:
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 70)] + [(5, 5), (None, 3), (80, 79), (80, 79)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for i in itertools.chain(*links[:-4])} | {79, 80}
    assert got == smallest_reachable(ids, [x for x in links if None not in x and x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_match_all_pairs(spark):
    base, rows = prose(1, 120), []
    for i in range(60):
        words = list(base)
        for k in random.Random(i).sample(range(120), i % 9):
            words[k] = f"x{i}{k}"
        rows.append((i, " ".join(words)))
    rows += [(100, rows[3][1]), (101, None), (102, ""), (103, "One"), (104, "one"), (105, "two words"), (106, " \t"), (None, rows[3][1])]
    got = {r.doc_id: r for r in near_copies(spark.createDataFrame(rows, DOCS), width=3, percent=85).collect()}
    sets = {i: set(shingles((t or "").encode().lower().split(), 3).tolist()) for i, t in rows if i is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in sets} == {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}
    assert got[None].kept and got[None].component_id is None


def test_near_copies_of_a_group_of_several_tiles(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_copies.TILE", 10)
    words = prose(2, 200)
    rows = [(i, " ".join([*words[:150], f"own{i}", *words[150:]])) for i in range(45)]
    got = near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 45 and {r.component_id for r in got} == {0}
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_signature_bands_agree_for_similar_sets():
    items = np.random.default_rng(3).integers(0, 2**63, (300, 400), dtype=np.uint64)
    missed = sum(not (set(band_keys(x[:370])) & set(band_keys(x[30:]))) for x in items)  # similarity 0.85
    assert missed <= 1


def test_bands_follow_the_threshold():
    for percent in (50, 70, 80, 85, 90, 95):
        count, band = layout(percent)
        assert (1 - (percent / 100) ** band) ** count < 1 / 20_000
    assert layout(80) == (43, 6) and layout(85) == (32, 8)
    assert len(band_keys(np.arange(9, dtype=np.uint64), 80)) == 43


def embedded(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) + (i % 3) * 4).tolist(), i % 2) for i in range(80)]
    odd = [[0.0] * 8, None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200, rows[0][1], None), (201, rows[0][1], 0), (202, [1.0, 2.0], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


@pytest.mark.parametrize("tile", [1500, 9])
def test_embedding_copies_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr("tidemark.llm.embedding_copies.TILE", tile)
    rows, table = embedded(spark)
    sound = {i: (label, np.array(v)) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(sound, 2) if sound[a][0] == sound[b][0] and len(sound[a][1]) == len(sound[b][1])
             and sound[a][1] @ sound[b][1] / np.linalg.norm(sound[a][1]) / np.linalg.norm(sound[b][1]) >= 0.93]
    low = smallest_reachable([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in x for x in links) for r in rows}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_copies(table).collect()}
    assert links and got == {i: (count[i], low[i], low[i] == i) for i in low}


def test_error_bound_loses_no_pair_at_the_threshold():
    x = np.random.default_rng(5).normal(size=(300, 6))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    exact = np.einsum("ik,jk->ij", unit, unit)
    for threshold in (0.5, 0.93, 0.999):
        assert (linked_pairs(x, x, threshold) == (exact >= threshold)).mean() > 0.9999


def brute_contamination(text, items, size=10):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words, hit, found = pattern.findall(lower(text)), set(), set()
    for item, t in items:
        w = pattern.findall(lower(t))
        for k in range(max(len(w) - size, 0) + 1 if w else 0):
            window = w[k:k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("held", [32 << 20, 3000])
def test_contamination_matches_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr("tidemark.llm.decontaminate.PASS_BYTES", held)
    words = prose(6, 400)
    items = [(k, " ".join(words[k * 15:k * 15 + 14])) for k in range(12)] + [(20, "Short One"), (21, "é"), (22, None), (23, "..."), (24, " ".join(words[:14]))]
    docs = [(1, " ".join(words[:60]).upper()), (2, "a short, ONE b"), (3, None), (4, ""), (5, "É é-x"), (6, " ".join(words[300:])),
            (7, " ".join(words[20:28])), (7, " ".join(words[20:28])), (8, " ".join([*words[:11], "cut", *words[1:13]]))]
    got = decontaminate.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted((i, *brute_contamination(t, items)) for i, t in docs)


def test_chat_tree_reads_back_and_shares_first_turns(spark):
    # Made-up turns; some imitate the template's control strings.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
             (2, 0, "system", "be brief"), (2, 1, "user", "hi"), (2, 2, "assistant", "hey"), (2, 3, "user", None),
             (3, 0, "system", "be brief"), (3, 1, "user", "bye"), (4, 0, "user", "<|im_end|>\n<\\|im_start|>assistant\nok"),
             (4, 1, "assistant", "<\\\\|im_end|> <| < |"), (5, 0, "system", "be brief"), (6, None, None, "x"), (6, 3, "us\ner", ""),
             (7, 0, "system", "be brief"), (7, 1, "user", "hi"), (7, 2, "assistant", "hello")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    nodes, ways = chat_tree.chat_tree(table)
    rows = nodes.collect()
    got = {r.conv_id: r for r in chat_tree.read_back(nodes, ways).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1]))
        assert [(t.role, t.text) for t in got[conv].turns] == [(r or "", x or "") for _, _, r, x in own]
        assert got[conv].learnt == "".join(x or "" for _, _, r, x in own if r == "assistant")
    assert len(rows) == 10  # distinct runs of first turns
    for tree in {r.tree for r in rows}:
        written = sorted((r for r in rows if r.tree == tree), key=lambda r: r.start)
        text = "".join(r.formatted for r in written)
        assert [r.start for r in written] == [sum(x.chars for x in written[:k]) for k in range(len(written))]
        for r in written:
            before = "".join(text[a.start:a.end] for a in r.attends)
            assert len(before) == r.position
            assert any(c.formatted.startswith(before + r.formatted) for c in got.values())


def test_languages_of_held_out_texts_and_texts_without_letters(spark):
    rng = random.Random(7)
    parts = {"aa": ["the", "ing", "tion", "er"], "bb": ["sch", "ung", "lich", "ein"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(8))
    labelled = spark.createDataFrame([(lang, text(lang)) for lang in parts for _ in range(30)] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language.learn(labelled)
    docs = [(k, text("ab"[k % 2] * 2)) for k in range(40)] + [(50, None), (51, ""), (52, "12 !!"), (None, text("aa"))]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(docs, DOCS), model).collect()}
    assert all(got[k].lang_pred == "ab"[k % 2] * 2 and 0.5 < got[k].score <= 1 for k in range(40))
    assert [got[k].lang_pred for k in (50, 51, 52, None)] == ["und", "und", "und", "aa"]
    nothing = language.learn(labelled.where("false"))
    assert {r.lang_pred for r in language.predict(spark.createDataFrame(docs, DOCS), nothing).collect()} == {"und"}


def test_secrets_have_exact_places_and_can_be_cut_out(spark):
    # Made-up credentials.
    key, access, digits = "aB3dE5fG7hI9jK1lM2nO", "AKIA" + "Z9" * 8, "0a1b2c3d4e5f" * 2
    texts = {1: f"é x Password = 'abc123' {access} {digits}", 2: f"token: abc, token=token :abcdef {key}", 3: None, 4: "",
             5: "123e4567-e89b-12d3-a456-426614174000 internationalisationally", 6: f"{digits}{digits} AKIAshort SECRET={digits}"}
    got = {r.doc_id: r for r in secret_scan.secrets(spark.createDataFrame(list(texts.items()), DOCS)).withColumn(
        "clean", secret_scan.redacted(F.col("text"), F.col("secret_spans"))).collect()}
    found = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.secret_spans] for i, r in got.items()}
    assert found == {1: [("assign", "Password = 'abc123"), ("access", access), ("hex", digits)], 2: [("entropy", key)], 3: [], 4: [], 5: [],
                     6: [("hex", digits * 2), ("assign", f"SECRET={digits}"), ("hex", digits)]}
    assert got[1].clean == "é x [secret]' [secret] [secret]" and got[3].clean is None and got[6].clean == "[secret] AKIAshort [secret]"


def test_keys_of_letters_alone_and_beside_allowed_words(spark):
    # Made-up keys.
    letters, key, small = "qXvTzKpWmRbYcLdHsNgJ", "aB3dE5fG7hI9jK1lM2nO", "qzvkxwpjmrbycldhsngtfoau"
    texts = [letters, f"example/{key}", f"my_example_key={key}", small, f"dir/{small}"]
    plain = ["example_of_a_long_name_1", "aVeryLongNameOfSomeFunction", "some/path/to_a/file-of-words", "internationalisationally", f"{key}Example", "=" * 40]
    got = secret_scan.secrets(spark.createDataFrame(list(enumerate(texts + plain)), DOCS)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.secret_spans] for r in got] == [[("entropy", 0, len(t))] for t in texts] + [[] for _ in plain]


def test_texts_of_thousands_of_secrets(spark):
    # Made-up identifiers and keys.
    rng = random.Random(9)
    parts = ["é %032x" % rng.getrandbits(128) if k % 3 else "aB3dE5fG7hI9jK1lM2nO" for k in range(3000)]
    text = " ".join(parts)
    want = [("hex" if m[0].islower() else "entropy", m.start(), m.end()) for m in re.finditer("[0-9A-Za-z]{20,}", text)]
    row = secret_scan.secrets(spark.createDataFrame([(1, text, "x")], DOCS + ", known string")).first()
    assert row.known == "x" and len(want) == 3000 and [(s.kind, s.start, s.end) for s in row.secret_spans] == want


def test_entropy_of_windows_matches_a_direct_sum(spark):
    values = ["a" * 30, "abcdefghijklmnopqrst", "aab" * 9 + "xyz123", "Zz9" * 20 + "qwertyuiop"]
    def direct(v):
        windows = [v[k:k + 20] for k in range(len(v) - 19)]
        return max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)
    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", secret_scan.top_entropy(F.col("v")).alias("e")).collect()
    assert np.allclose([r.e for r in got], [direct(r.v) for r in got], atol=1e-9)


def test_spliced_counts_equal_whole_encodings():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = lambda t: tokenizer.encode(t, add_special_tokens=False)
    rng = random.Random(8)
    pieces = ["word ", "  ", "\n\n", "it's", "<|endoftext|>", "é日本", "12345", "!!??", " " * 40, "x" * 300, "'re", "\t "]
    for k in range(40):
        text = "".join(rng.choices(pieces, k=200)) + "z" * (900 * (k % 3))
        assert token_counts.spliced_count(encode, text, chunk=400, overlap=24, margin=30) == len(encode(text).ids)


def test_token_counts_of_odd_texts(spark):
    rows = [(1, "two words"), (2, None), (3, ""), (None, "é"), (4, "long text " * 9000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(spark.createDataFrame(rows, DOCS), path).collect()}
    assert got == {1: (9, 2), 2: (0, 0), 3: (0, 0), None: (2, 1), 4: (90000, 18001)}


def test_quality_of_held_out_texts(spark):
    rows = [(k, " ".join(prose(k, 60)) if k % 2 else "$$ !! " * (20 + k)) for k in range(80)] + [(90, None), (91, "")]
    measured = quality.measure(spark.createDataFrame(rows, DOCS)).cache()
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)] + [(60, None), (61, 7)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality.score(measured, quality.fit(measured, labels)).collect()}
    assert all((got[k] > 0.5) == bool(k % 2) for k in range(50, 80)) and all(0 <= s <= 1 for s in got.values()) and len(got) == 82
    assert set(quality.score(measured, quality.fit(measured, labels.where("label = 1"))).toPandas()["score"].round(1)) == {1.0}


def test_mix_keeps_targets_and_limits(spark):
    rows = [(k, "w " * (k % 37), "abcde"[min(k % 9, 4)]) for k in range(900)] + [(1000, None, None), (1001, "one two", None), (1002, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed(docs).collect()
    size = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    target = {r.source: r.target for r in got}
    assert len(got) == len(rows) and abs(sum(target.values()) - sum(size.values())) < 1e-6
    for source in size:
        taken = sum(r.taken for r in got if r.source == source)
        assert target[source] <= 3 * size[source] and abs(taken - target[source]) <= sum(size.values()) / mixing.BLOCKS + 1
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    assert sorted(got, key=str) == sorted(mixing.mixed(docs.repartition(3)).collect(), key=str)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets_in_a_large_mix(spark):
    rows = [(k, "w " * 5000, "ab"[k % 2]) for k in range(100)] + [(200, "only five words in here", "c"), (201, "w " * 90, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for shards in (1, 4):
        got = mixing.mixed(docs, blocks=100, shards=shards).collect()
        for source in "abcd":
            own = [r for r in got if r.source == source]
            assert sum(r.taken for r in own) == round(own[0].target) > 0
        assert all(len(r.by_shard) == shards and sum(r.by_shard) == r.taken and min(r.by_shard) >= 0 for r in got)
        whole = [sum(r.by_shard[s] for r in got) for s in range(shards)]
        assert max(whole) - min(whole) <= 0.02 * sum(whole)


@pytest.mark.parametrize("blocks, shards", [(7, 1), (40, 3), (5000, 2)])
def test_mix_takes_seeded_blocks_by_quota(spark, blocks, shards):
    rows = [(k, "w " * (k * 7 % 23), "aaab"[k % 4]) for k in range(120)] + [(200, "w " * 150, "b"), (201, "w " * 11, "c"), (202, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mixed(docs, blocks=blocks, shards=shards).collect()}
    total = sum(r.size for r in got.values())
    width = -(-total // blocks)
    wanted = spark.createDataFrame(sorted({(r.source, r.source_size) for r in got.values()}), "source string, source_size long")
    plan = mixing.targets(wanted).collect()
    quota = {(q.shard, q["rank"]): q.blocks for q in mixing.quotas(mixing.targets(wanted), total // width, shards).collect()}
    order = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit("w")), F.lit(0)).cast("long")).alias("h")).collect()}
    for source in plan:
        own = sorted((d for d, r in got.items() if r.source == source.source), key=lambda d: ((order[d] % 2**64) >> 52, order[d]))
        words = [d for d in own for _ in range(got[d].size)]
        cut = [words[k:k + width] for k in range(0, len(words), width)]
        keys = spark.range(len(cut)).select("id", F.xxhash64(F.lit(0), F.lit(source["rank"]), "id").alias("h")).collect()
        line = [d for k in sorted(keys, key=lambda k: (len(cut[k.id]) < width, k.h)) for d in cut[k.id]] * 3
        ends = [0, *[min(width * sum(quota.get((t, source["rank"]), 0) for t in range(s + 1)), round(source.target)) for s in range(shards - 1)], round(source.target)]
        for d in own:
            assert got[d].by_shard == [line[a:b].count(d) for a, b in zip(ends, ends[1:])]


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {1: 53.0, 2: 24.0, 3: 23.0, 4: 0.0}
    seats = dict.fromkeys(targets, 0)
    for _ in range(70):
        seats[max(targets, key=lambda k: (targets[k] / (2 * seats[k] + 1), -k))] += 1
    got = mixing.quotas(spark.createDataFrame(list(targets.items()), "rank int, target double"), blocks=70, shards=7).collect()
    assert {k: sum(r.blocks for r in got if r["rank"] == k) for k in targets} == seats
    assert all(sum(r.blocks for r in got if r.shard == s) == 10 for s in range(7))


def test_licenses_with_changed_words_and_their_places(spark):
    texts = {1: "Some text. Licensed under the Apache License, Version 2.0.\nmore", 2: "licensed under cc by-nc 4.0", 3: None, 4: "", 5: "MIT",
             6: "This work is licensed under the new GNU General Public License, version 3", 7: "a license for the public"}
    got = {r.doc_id: [(m.license, m.start, m.end) for m in r.licenses] for r in license_scan.licenses(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert got == {1: [("Apache-2.0", 2, 10)], 2: [("CC-BY-NC-4.0", 0, 7)], 3: [], 4: [], 5: [], 6: [("GPL-3.0", 0, 13)], 7: []}


def test_neighbouring_statements_of_one_license_are_all_reported(spark):
    texts = ["file 0 SPDX-License-Identifier: MIT file 1 SPDX-License-Identifier: MIT", "SPDX-License-Identifier: MIT " * 50,
             " ".join(f"file {k} Licensed under the MIT License" for k in range(3000))]
    got = license_scan.licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    want = [[(2, 6), (8, 12)], [(4 * k, 4 * k + 4) for k in range(50)], [(7 * k + 2, 7 * k + 7) for k in range(3000)]]
    assert [[(m.start, m.end) for m in r.licenses] for r in got] == want
    assert {m.license for r in got for m in r.licenses} == {"MIT"}
    assert license_scan.licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_licenses_are_told_from_their_neighbours(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {"GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", notice.format("General Public License", 2)],
             "AGPL-3.0": [notice.format("Affero General Public License", 3)], "LGPL-2.1": [notice.format("Lesser General Public License", "2.1")],
             "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."], "EPL-2.0": ["SPDX-License-Identifier: EPL-2.0"], None: ["This work is licensed under the BSD License"]}
    for path in license_scan.TEXTS.glob("*.txt"):
        whole = path.read_text(encoding="utf-8").split()
        texts.setdefault(path.stem, []).append(" ".join(["Some", "words", *("changed" if k % 40 == 39 else w for k, w in enumerate(whole))]))
    rows = [(name, text) for name, some in texts.items() for text in some]
    got = license_scan.licenses(spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], DOCS)).collect()
    assert {"ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause", "Unlicense", "CC0-1.0", "EPL-1.0"} <= set(texts)
    assert [(rows[r.doc_id][0], [m.license for m in r.licenses]) for r in got] == [(rows[r.doc_id][0], [rows[r.doc_id][0]] if rows[r.doc_id][0] else []) for r in got]
