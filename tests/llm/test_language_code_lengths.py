"""Code lengths of the language models, compared with a byte-by-byte walk through plain context counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import language


def follows(texts: list[bytes], most: int) -> dict[bytes, Counter]:
    """How often each byte follows each context, of the runs that are as frequent as the ``most``-th and more."""
    runs = Counter(t[i - k:i] for t in texts for k in range(1, language.LONGEST + 1) for i in range(k, len(t) + 1))
    sizes = sorted(runs.values(), reverse=True)
    least = next(n for n in sorted(set(sizes)) if sum(s >= n for s in sizes) <= most)
    after: dict[bytes, Counter] = defaultdict(Counter)
    for run, n in runs.items():
        if n >= least:
            after[run[:-1]][run[-1]] = n
    return after, runs


def bits(text: bytes, after: dict[bytes, Counter], runs: Counter) -> float:
    total = 0.0
    for i, byte in enumerate(text):
        p = 1.0
        for k in range(min(i, language.LONGEST - 1), -1, -1):
            context = text[i - k:i]
            counts = after.get(context)
            if not counts:
                continue
            seen = runs[context] if k else sum(counts.values())
            if byte in counts:
                p *= counts[byte] / (seen + len(counts))
                break
            p *= (seen - sum(counts.values()) + len(counts)) / (seen + len(counts))
        else:
            p /= 256
        total -= math.log2(p)
    return total


@pytest.mark.parametrize("runs, piece", [(1 << 17, 1 << 16), (300, 1 << 16), (1 << 17, 7)])
def test_code_lengths_equal_those_of_plain_context_trees(spark, monkeypatch, runs, piece):
    rng = random.Random(3)
    words = {"pl": "żółw gęś łąka się był jest nie", "sk": "žaba ľad som bol je nie sa", "en": "the cat is not a dog it was"}
    speak = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    known = [(lang, speak(lang, rng.randint(1, 12))) for lang in words for _ in range(12)] + [("en", "a\0b"), ("en", "")]
    monkeypatch.setattr(language, "RUNS", runs)
    monkeypatch.setattr(language, "LOOKED_UP", piece)
    model = language.learn(spark.createDataFrame(known, "lang string, text string"))
    assert model.names == ["en", "pl", "sk"]
    texts = [language.plain_bytes(t) for t in [*(speak(lang, 9) for lang in words for _ in range(4)), "x", "zażółć € \0\0 ü", "tHE", "a" * 50]]
    got = language.code_lengths(model, texts)
    for k, lang in enumerate(model.names):
        trees = follows([language.plain_bytes(t) for name, t in known if name == lang], runs // 3)
        assert np.allclose(got[:, k], [bits(t, *trees) for t in texts], rtol=1e-5)


def test_close_languages_are_told_apart_and_samples_suffice(spark):
    # Made-up sentences of two languages that share most of their words.
    rng = random.Random(5)
    shared, own = "po do na za je to dom voda ruka noha oko".split(), {"cs": "že být jsem řeka také když".split(), "sk": "že byť som rieka tiež keď".split()}
    speak = lambda lang: " ".join(rng.choices(shared, k=8) + rng.choices(own[lang], k=3))
    known = [(k, lang, speak(lang)) for k in range(400) for lang in own]
    asked = [(k, ("cs", "sk")[k % 2]) for k in range(100)]
    docs = spark.createDataFrame([(k, speak(lang)) for k, lang in asked], "doc_id long, text string")
    for learnt in (1 << 22, 4000):
        model = language.learn(spark.createDataFrame(known, "doc_id long, lang string, text string"), learnt)
        got = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
        assert sum(got[k] == lang for k, lang in asked) >= 97
