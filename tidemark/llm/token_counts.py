"""Token counts of texts of any length, by splicing overlapping chunks.

A huge text is encoded in overlapping chunks with offsets.  Where a word of the
tokenizer starts at the same character in both chunks, both encodings agree on
all that follows, because a tokenizer splits words from left to right; there
the chunks are spliced.  Without such a place the overlap is widened.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import batch, short_batches

#: Characters of a chunk; texts up to this length are encoded whole.
CHUNK = 32_768
#: Characters that neighbouring chunks share at first.
OVERLAP = 256
#: Characters of short texts encoded together.
TOGETHER = 262_144

COUNTED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def word_starts(encoding, offset: int) -> dict[int, int]:
    """The token at which each word begins, by the character at which it begins."""
    starts, before = {}, None
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != before:
            starts.setdefault(offset + start, k)
            before = word
    return starts


def spliced_count(encode: Callable, text: str, chunk: int = CHUNK, overlap: int = OVERLAP, margin: int = 16) -> int:
    """The number of tokens of a text, from encodings of at most a few chunks' length.

    ``margin`` characters before a chunk's end are no place to splice, because a
    word or special token there may go on in the next chunk; it must exceed the
    longest special token.
    """
    total, start, first = 0, 0, 0
    end = min(chunk, len(text))
    left = encode(text[:end])
    while end < len(text):
        starts, shared = word_starts(left, start), overlap
        while True:
            begin = max(end - shared, start)
            if begin == start:  # no common place in the whole chunk: double its length
                end = min(2 * end - start, len(text))
                left = encode(text[start:end])
                break
            stop = min(begin + chunk + shared, len(text))
            right = encode(text[begin:stop])
            new = word_starts(right, begin)
            common = [p for p in new if begin < p <= end - margin and starts.get(p, -1) >= first]
            if common:
                total += starts[max(common)] - first
                start, end, left, first = begin, stop, right, new[max(common)]
                break
            shared *= 2
    return total + len(left.ids) - first


def _count(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        margin = 16 + max([0, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])

        def encode(text: str):
            return tokenizer.encode(text, add_special_tokens=False)

        for rows in batches:
            texts = [t or "" for t in rows.column(1).to_pylist()]
            counts, waiting, size = [0] * len(texts), [], 0
            for k, text in enumerate(texts):
                if len(text) > CHUNK:
                    counts[k] = spliced_count(encode, text, margin=margin)
                else:
                    waiting.append(k)
                    size += len(text)
                if waiting and (size > TOGETHER or k == len(texts) - 1):
                    for j, found in zip(waiting, tokenizer.encode_batch_fast([texts[j] for j in waiting], add_special_tokens=False)):
                        counts[j] = len(found)
                    waiting, size = [], 0
            yield batch(COUNTED, (rows.column(0), [len(t.encode("utf-8", "replace")) for t in texts], counts))
    return run


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents(doc_id, text)``.

    ``tokenizer`` is the path of a tokenizer's JSON file, which the driver reads
    and sends to the tasks.  Counts are those of the whole text, without added
    begin and end tokens; a null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    return short_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        _count(model), "doc_id long, n_bytes long, n_tokens long")
