"""A text without a place to splice takes time that grows with its length, not with the square of it."""

import os
import random

from tokenizers import Tokenizer

from tidemark.llm.token_counts import spliced_count


def test_a_very_long_word_is_encoded_a_few_times_only():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = []

    def encode(text):
        encoded.append(len(text))
        return tokenizer.encode(text, add_special_tokens=False)

    word = "".join(random.Random(1).choices("abcdefghij", k=100_000))
    for text in (word, "some words " * 500 + word + " and more" * 500):
        encoded.clear()
        assert spliced_count(encode, text, chunk=1000, overlap=50) == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert sum(encoded) < 12 * len(text)
