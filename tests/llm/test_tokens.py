"""Remembered words give the same ids as encoding each whole text."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from roomrank.llm.tokens import TextEncoder

# Made up for the test: gaps, signs and special tokens that may or may not start a new token.
PARTS = [
    "a", "Word", "s'", "'s", "don't", " ", " ", "  ", "\n", "\n\n", "\n\n\n", "\t", "\r\n", ".", "$$$", "|>", "x>",
    "<|endoftext|>", "12", "é", "字", "。", "_", " ", "\x1c", "...", "\x85",
]


def test_random_texts(tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(5000)] + [None, "word " * 20000]
    whole = Tokenizer.from_str(tokenizer)
    for remembered in (50, 2_000_000):
        encoder = TextEncoder(tokenizer, remembered)
        for at in range(0, len(texts), 300):
            for text, ids in zip(texts[at : at + 300], encoder.encode(texts[at : at + 300])):
                assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
