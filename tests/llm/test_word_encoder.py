"""Words encoded piece by piece against the tokenizer's own encoding, on made-up words."""

import os
import random

import numpy as np

from wordcell.llm.token_files import Encoder


def test_words_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(4)
    letters = ["a", "E", "'s", "'", "LL", "7", "½", "²", "é", "É", "ß", "İ", "ŉ", "ſ", "ẞ", "Σ", "σ", "语", "_", "-", "<|endoftext|>", "<|", "é", "\xa0",
               "\x1c", "\x85", "\xad", "😀", "ǅ", "K", "ª"]
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(20_000)]
    words += [chr(c) + tail for c in range(33, 0x250) for tail in ("", "x", "'S")]
    encoder = Encoder(path, "<u2")
    got = encoder.encode([word.encode() for word in words])
    for word, ids in zip(words, got):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, repr(word)
    assert encoder.encode([" ".join(words[:50]).encode()]) == [b"".join(got[:50])]
