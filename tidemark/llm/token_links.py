"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

Texts are cut at single spaces between other characters, where both tokenizers
start a new token whatever stands around them, so each distinct chunk is encoded
once per task.  Everything after that is Arrow: token lists are flattened with
their parents' indices, byte lengths are summed up to token ends, a hash join on
those ends finds where both tokenizations end together, and grouped counts give
the links.  Tasks count the pairs of ids per block of documents; Spark adds the
blocks' counts up and gives each block those of its own pairs back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import short_batches, stored

#: A space that begins a token in both tokenizers.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Marks texts in which other spaces occur: beside white space or at an end.
ODD_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] | [\s\x0b\x1c-\x1f\x{85}\p{Z}]|\A | \z"
#: Bytes of text aligned at once; longer texts are aligned in parts.
SLAB = 1 << 19
#: Bytes of text whose results are stored together.
BLOCK = 1 << 20
#: Blocks stored in one file, which a task reads at once.
BLOCKS_PER_FILE = 8
#: Distinct chunks that a task remembers, and their bytes with those of their tokens.
REMEMBERED, REMEMBERED_BYTES = 500_000, 1 << 26
#: Chunks that are encoded as one text.
JOINED = 500
#: Tokens of a group from which on equal ones are counted before they are paired.
LONG = 8
#: Bits of a token id of the second tokenizer within a pair.
SECOND_BITS = 24

ALIGNED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("digest", pa.list_(pa.string())),
    ("doc", pa.list_(pa.int32())), ("pair", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ("own_pair", pa.list_(pa.int64())), ("own_docs", pa.list_(pa.int64()))])
ALIGNED_DDL = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digest array<string>, "
               "doc array<int>, pair array<long>, times array<long>, own_pair array<long>, own_docs array<long>")
LINKED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                    ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])
LINKED_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the others for 256 and up, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def first_tokenizer(stored_model: bytes) -> tuple[Callable, list[bytes]]:
    """Encoder and token bytes of a byte-level vocabulary; a space is put before each text."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(stored_model.decode())
    model.no_truncation()
    model.no_padding()
    model.encode_special_tokens = True
    alphabet = byte_alphabet()
    names = [model.id_to_token(k) or "" for k in range(model.get_vocab_size())]
    pieces = [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode() for name in names]
    return lambda texts: [e.ids for e in model.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], pieces


def second_tokenizer(stored_model: bytes) -> tuple[Callable, list[bytes]]:
    """Encoder and token bytes of a piece vocabulary, which puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=stored_model)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("a piece goes on after a space, so texts cannot be cut there")
    pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
              for k, name in enumerate(names)]
    return lambda texts: model.encode(texts, num_threads=1), pieces


class Chunks:
    """The tokens of every chunk met so far, as Arrow lists."""

    def __init__(self, first: tuple, second: tuple):
        self.sides = first, second
        self.sizes = [pa.array([len(p) for p in pieces], pa.int64()) for _, pieces in self.sides]
        self.forget()

    def forget(self) -> None:
        """Drop what is remembered."""
        self.names = pa.array([], pa.string())
        self.tokens = [pa.array([], pa.list_(pa.int32()))] * 2
        self.whole, self.bytes = np.zeros(0, bool), np.zeros(0, np.int64)

    def find(self, chunks: pa.Array) -> np.ndarray:
        """The place of each chunk; new ones are encoded together."""
        if len(self.names) > REMEMBERED or sum(a.nbytes for a in (self.names, *self.tokens)) > REMEMBERED_BYTES:
            self.forget()
        distinct = chunks.dictionary_encode()
        names = distinct.dictionary
        place = pc.fill_null(pc.index_in(names, value_set=self.names), -1).to_numpy().copy()
        # White space at the end of a chunk comes from the end of a text; such chunks are not joined with others.
        inner = pc.equal(pc.utf8_trim_whitespace(names), names).to_numpy(zero_copy_only=False)
        for joined, wanted in ((JOINED, inner), (1, ~inner)):
            new = np.flatnonzero((place < 0) & wanted)
            if len(new):
                place[new] = len(self.names) + np.arange(len(new))
                self.add(names.take(pa.array(new)), joined)
        return place[distinct.indices.to_numpy()]

    def add(self, new: pa.Array, joined: int) -> None:
        """Encode further chunks and remember them."""
        found = [encoded(new, joined, encode, pieces, sizes.to_numpy()) for (encode, pieces), sizes in zip(self.sides, self.sizes)]
        self.names = pa.concat_arrays([self.names, new])
        self.tokens = [pa.concat_arrays([old, tokens]) for old, (tokens, _) in zip(self.tokens, found)]
        self.whole = np.concatenate((self.whole, found[0][1] & found[1][1]))
        self.bytes = np.concatenate((self.bytes, pc.binary_length(new).to_numpy() + 1))


def encoded(chunks: pa.Array, joined: int, encode: Callable, pieces: list[bytes], sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The tokens of each chunk, and whether they give it back byte for byte.

    ``joined`` chunks at a time are encoded as one text and told apart by their
    lengths; if that text does not come back whole, each chunk is encoded alone.
    """
    lists, whole = [], []
    parts = [chunks[k:k + joined] for k in range(0, len(chunks), joined)]
    texts = [" ".join(part.to_pylist()) for part in parts]
    for part, text, ids in zip(parts, texts, encode(texts)):
        same = b"".join(map(pieces.__getitem__, ids)) == b" " + text.encode()
        ids, stops = np.array(ids, np.int32), np.cumsum(pc.binary_length(part).to_numpy().astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(sizes[ids]), stops) + 1 if same else np.array([len(ids)])
        same = same and bool((np.cumsum(sizes[ids])[cuts - 1] == stops).all())
        if not same and len(part) > 1:
            tokens, alone = encoded(part, 1, encode, pieces, sizes)
        else:
            tokens, alone = pa.ListArray.from_arrays(pa.array([0, *cuts], pa.int32()), pa.array(ids)), np.full(len(part), same)
        lists.append(tokens)
        whole.append(alone)
    return pa.concat_arrays(lists), np.concatenate(whole)


def cut(texts: pa.Array) -> pa.Array:
    """The chunks of each text; null and empty texts have none."""
    texts = pc.fill_null(texts, "")
    odd = pc.or_(pc.match_substring_regex(texts, ODD_SPACE), pc.equal(texts, ""))
    rest = pa.array([CUT.split(t) if t else [] for t in texts.filter(odd).to_pylist()], pa.list_(pa.string()))
    odd = odd.to_numpy(zero_copy_only=False)
    order = np.argsort(np.concatenate((np.flatnonzero(~odd), np.flatnonzero(odd))))
    return pa.concat_arrays([pc.split_pattern(texts.filter(pa.array(~odd)), " "), rest]).take(pa.array(order))


def flattened(lists: pa.Array, owners: np.ndarray, sizes: pa.Array) -> pa.Table:
    """One row per token: ``owner`` of its list, ``id``, ``end`` in bytes from the start and its number ``at``."""
    ids = pc.list_flatten(lists)
    return pa.table({"owner": pc.take(pa.array(owners), pc.list_parent_indices(lists)), "id": ids,
                     "end": pc.cumulative_sum(pc.take(sizes, ids)), "at": pa.array(np.arange(len(ids)))})


def grouped(first: pa.Table, second: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Both tables with ``group``: its number, new after each byte at which a token of both ends."""
    ends = first.select(["end", "at"]).join(second.select(["end", "at"]), "end", join_type="inner", right_suffix="_b")
    out = []
    for table, at in ((first, "at"), (second, "at_b")):
        closes = np.zeros(len(table), np.int64)
        closes[ends[at].to_numpy()] = 1
        total = pc.cumulative_sum(pa.array(closes))
        out.append(table.append_column("group", pc.subtract(total, pa.array(closes))))
    return tuple(out)


def counted(tokens: pa.Table) -> pa.Table:
    """``group, id, owner, n``, where equal ids of a long group are counted together.

    A long group then costs its distinct ids only when it is paired.
    """
    group = tokens["group"].to_numpy()
    long = pa.array(np.bincount(group)[group] > LONG)
    few = tokens.filter(pc.invert(long)).select(["group", "id", "owner"])
    many = tokens.filter(long).group_by(["group", "id"]).aggregate([("owner", "min"), ([], "count_all")])
    return pa.concat_tables([few.append_column("n", pa.array(np.ones(len(few), np.int64))),
                             many.select(["group", "id", "owner_min", "count_all"]).rename_columns(["group", "id", "owner", "n"])])


def pair_counts(first: pa.Table, second: pa.Table) -> pa.Table:
    """``owner, pair, times``: how often two ids share a group, per owner."""
    both = counted(first).join(counted(second).select(["group", "id", "n"]), "group", join_type="inner", right_suffix="_b")
    pair = pc.bit_wise_or(pc.shift_left(both["id"].cast(pa.int64()), SECOND_BITS), both["id_b"].cast(pa.int64()))
    return summed(pa.table({"owner": both["owner"], "pair": pair, "times": pc.multiply(both["n"], both["n_b"])}))


def summed(links: pa.Table) -> pa.Table:
    """Link counts with one row per owner and pair."""
    out = links.group_by(["owner", "pair"]).aggregate([("times", "sum")])
    return out.select(["owner", "pair", "times_sum"]).rename_columns(["owner", "pair", "times"])


def group_texts(tokens: pa.Table, groups: int) -> pa.Array:
    """The ids of each group in order, joined by commas."""
    starts = np.searchsorted(tokens["group"].to_numpy(), np.arange(groups + 1)).astype(np.int32)
    names = tokens["id"].cast(pa.string()).combine_chunks()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), names), ",")


class Block:
    """The results of one block of documents, gathered slab by slab."""

    def __init__(self):
        self.doc_ids, self.digests, self.links, self.bytes = [], [], [], 0
        self.sums = {name: [] for name in ("n_a", "n_b", "n_groups")}

    def add(self, doc_id: int) -> int:
        """A further document, as yet without tokens; returns its number."""
        self.doc_ids.append(doc_id)
        self.digests.append(Digest())
        for sums in self.sums.values():
            sums.append(0)
        return len(self.doc_ids) - 1

    def align(self, chunks: Chunks, slab: list[tuple[int, np.ndarray]]) -> None:
        """Add the tokens, groups and links of some documents, each given by the places of its chunks."""
        if not slab:
            return
        owners = np.repeat([doc for doc, _ in slab], [len(part) for _, part in slab])
        at = np.concatenate([part for _, part in slab])
        first, second = grouped(*(flattened(pc.take(lists, pa.array(at)), owners, sizes)
                                  for lists, sizes in zip(chunks.tokens, chunks.sizes)))
        groups = int(first["group"][-1].as_py()) + 1
        text = pc.binary_join_element_wise(group_texts(first, groups), group_texts(second, groups), "|")
        heads = np.searchsorted(first["group"].to_numpy(), np.arange(groups))
        of_group = first["owner"].to_numpy()[heads]
        for name, owner in (("n_a", first["owner"]), ("n_b", second["owner"]), ("n_groups", pa.array(of_group))):
            for doc, n in zip(*(c.tolist() for c in np.unique(owner.to_numpy(), return_counts=True))):
                self.sums[name][doc] += n
        docs, starts = np.unique(of_group, return_index=True)
        parts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, groups], pa.int32()), text), ";")
        for doc, part in zip(docs.tolist(), parts):
            self.digests[doc].update(part.as_py().encode())
        self.links.append(pair_counts(first, second))

    def row(self, number: int) -> pa.RecordBatch:
        """The block as one row, with the number of its documents that hold each pair."""
        empty = pa.table({"owner": pa.array([], pa.int64()), "pair": pa.array([], pa.int64()), "times": pa.array([], pa.int64())})
        links = pa.concat_tables(self.links or [empty])
        if len(self.links) > 1:  # a document may lie in several slabs
            links = summed(links)
        own = links.group_by("pair").aggregate([([], "count_all")])
        values = [[number], [self.doc_ids], *([self.sums[n]] for n in ("n_a", "n_b", "n_groups")), [[d.name() for d in self.digests]]]
        lists = [links["owner"].cast(pa.int32()), links["pair"], links["times"], own["pair"], own["count_all"]]
        whole = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c.combine_chunks()) for c in lists]
        return pa.RecordBatch.from_arrays([*(pa.array(v, f.type) for v, f in zip(values, ALIGNED)), *whole], schema=ALIGNED)


class Digest:
    """A SHA-256 of parts joined by semicolons; without any part its name is empty."""

    def __init__(self):
        self.hash, self.used = hashlib.sha256(), False

    def update(self, part: bytes) -> None:
        """Add a part."""
        self.hash.update(b";" + part if self.used else part)
        self.used = True

    def name(self) -> str:
        """The digest in hexadecimal digits."""
        return self.hash.hexdigest() if self.used else ""


def _align(first, second, slab: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        chunks = Chunks(first_tokenizer(first.value), second_tokenizer(second.value))
        number, block = TaskContext.get().partitionId() << 32, Block()
        for rows in batches:
            parts = cut(rows.column(1))
            found = np.split(chunks.find(parts.flatten()), np.cumsum(pc.list_value_length(parts).to_numpy())[:-1])
            waiting, size = [], 0
            for doc_id, at in zip(rows.column(0).to_pylist(), found):
                doc = block.add(doc_id)
                ends = np.cumsum(chunks.bytes[at])
                block.bytes += int(ends[-1]) if len(at) else 0
                if len(at) and chunks.whole[at].all():
                    for part in np.split(at, np.flatnonzero(np.diff(ends // slab)) + 1):
                        waiting.append((doc, part))
                        size += int(chunks.bytes[part].sum())
                        if size >= slab:
                            block.align(chunks, waiting)
                            waiting, size = [], 0
                if block.bytes >= most:
                    block.align(chunks, waiting)
                    yield block.row(number)
                    number, block, waiting, size = number + 1, Block(), [], 0
            block.align(chunks, waiting)
        if block.doc_ids:
            yield block.row(number)
    return run


def _look_up(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    flat = {name: pc.list_flatten(blocks[name]).combine_chunks() for name in ALIGNED.names[1:9]}
    links = pa.table({k: flat[k] for k in ("doc", "pair", "times")}).join(counts.select(["pair", "docs", "best"]), "pair", join_type="inner")
    weighted = pa.table({"doc": links["doc"], "n": links["times"], "best": pc.multiply(links["times"], links["best"].cast(pa.int64())),
                         "sum": pc.multiply(links["times"], links["docs"])})
    per_doc = weighted.group_by("doc").aggregate([("n", "sum"), ("best", "sum"), ("sum", "sum")])
    columns = []
    for name in ("n_sum", "best_sum", "sum_sum"):
        values = np.zeros(len(flat["doc_id"]), np.int64)
        values[per_doc["doc"].to_numpy()] = per_doc[name].to_numpy()
        columns.append(pa.array(values))
    return pa.table([flat["doc_id"], flat["n_a"], flat["n_b"], flat["n_groups"], *columns, flat["digest"]], schema=LINKED)


def token_links(documents: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every row of ``documents(doc_id, text)``.

    ``first`` is the path of a byte-level vocabulary (``tokenizers``), ``second``
    that of a piece vocabulary (``sentencepiece``); both encode the text after
    one space, without special tokens.  The driver reads both files and sends them
    to the tasks.  Tokens
    between two bytes at which both tokenizations end form a group, and each
    token of the first side is linked with each of the second in its group.

    Returns ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the links whose
    pair of ids occurs in as many documents as any pair of the same first id;
    ``count_sum``, those numbers of documents added up over all links; and
    ``groups_sha256``, a digest of all groups.  Null and empty texts, and texts
    that a tokenizer does not give back byte for byte, have no tokens.  Repeated
    rows count as documents of their own; other columns are ignored.
    """
    texts = short_batches(documents.select(F.col("doc_id").cast("long"), "text"))
    models = []
    for path in (first, second):
        with open(path, "rb") as file:
            models.append(documents.sparkSession.sparkContext.broadcast(file.read()))
    blocks = stored(texts.mapInArrow(_align(*models, SLAB, BLOCK), ALIGNED_DDL), "aligned", BLOCKS_PER_FILE)
    own = blocks.select("block", F.explode(F.arrays_zip("own_pair", "own_docs")).alias("own")).select(
        "block", F.col("own.own_pair").alias("pair"), F.col("own.own_docs").alias("docs"))
    side = F.shiftright("pair", SECOND_BITS)
    total = stored(own.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair_counts")
    most = total.groupBy(side.alias("first")).agg(F.max("docs").alias("most"))
    known = total.withColumn("first", side).join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    counts = own.select(F.col("block").alias("of_block"), "pair").join(known, "pair")
    return blocks.drop("own_pair", "own_docs").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(_look_up, LINKED_DDL)
