"""Token alignment against a plain loop over the tokenizers' own results for whole texts."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import token_links as tl
from tidemark.llm.common import stored

TEXTS = ["The quick brown fox.", "  two  spaces ", "a", " ", "\n", "naïve café ☃ 漢字かな交じり文", "x y   z", "<|endoftext|> <s> </s> <unk> <0x41>",
         "it's we'll 12345 1,000 --- ...", "tab\tand\r\nline \n next", "😀😀 👩‍👩‍👧 é", "\x00 \x1c b", "The quick brown fox.", "▁ a▁b", "word " * 400,
         "ﬁ ligature ½ Ⅷ", "a ́b", None, ""]


def plain(texts: list[str | None], first: str, second: str) -> list[tuple]:
    """Tokens, groups and links of whole texts, one token after the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    alphabet = tl.byte_alphabet()
    documents = []
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
                 for i in b_model.encode(text)]
            whole = (" " + text).encode()
            if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
                ends = [set(), set()]
                for side, tokens in zip(ends, (a, b)):
                    at = 0
                    for _, token in tokens:
                        at += len(token)
                        side.add(at)
                common = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in common]
                for k, tokens in enumerate((a, b)):
                    at = 0
                    for i, token in tokens:
                        at += len(token)
                        groups[sum(c < at for c in common)][k].append(i)
        documents.append(groups)
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in documents]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    name = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return [(k, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
             sum(n for pair, n in found.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in found.items()),
             hashlib.sha256(name(groups).encode()).hexdigest() if groups else "")
            for k, (groups, found) in enumerate(zip(documents, links))]


@pytest.fixture()
def models() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_links_match_a_plain_loop(spark, models, monkeypatch):
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, pair int").repartition(3)
    for slab, block in ((tl.SLAB, tl.BLOCK), (40, 90)):
        monkeypatch.setattr(tl, "SLAB", slab)
        monkeypatch.setattr(tl, "BLOCK", block)
        got = sorted(tuple(r) for r in tl.token_links(table, *models).collect())
        assert got == plain(TEXTS, *models)


def test_no_rows_give_no_rows(spark, models):
    assert tl.token_links(spark.createDataFrame([], "doc_id long, text string"), *models).count() == 0


def test_files_hold_few_blocks(spark, models, monkeypatch):
    kept = []
    monkeypatch.setattr(tl, "BLOCK", 16)
    monkeypatch.setattr(tl, "stored", lambda *args: kept.append(stored(*args)) or kept[-1])
    table = spark.createDataFrame([(k, f"some words of text {k}") for k in range(40)], "doc_id long, text string").coalesce(1)
    assert tl.token_links(table, *models).count() == 40
    sizes = [r["count"] for r in kept[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 40 and max(sizes) <= tl.BLOCKS_PER_FILE


def test_long_chunks_are_forgotten_by_their_bytes(models, monkeypatch):
    monkeypatch.setattr(tl, "REMEMBERED_BYTES", 2000)
    sides = [load(open(path, "rb").read()) for load, path in zip((tl.first_tokenizer, tl.second_tokenizer), models)]
    chunks = tl.Chunks(*sides)
    for k in range(5):
        assert chunks.find(pa.array([f"{k}" * 1500])).tolist() == [0]
