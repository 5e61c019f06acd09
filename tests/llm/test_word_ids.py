"""Tokens of whole texts, made word by word, equal the tokenizer's own."""

import os
import random

import pyarrow as pa

from parcelflow.llm import best_fit
from parcelflow.llm import textbytes as tb

# Letters, marks, spaces and special tokens that could be split or folded wrongly.
PARTS = [*"aBcéß' .,;:!?\n\t 　…1２)('sRÉİ\x01|<", "<|startoftext|>", "<|STARTOFTEXT|>", "'re", "...", "日本"]


def test_ids_equal_the_tokenizer():
    words = best_fit.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert words.parts_marks and words.ignores_case
    rng = random.Random(1)
    for trial in range(40):
        parts = PARTS if trial % 2 else [p for p in PARTS if "<" not in p]
        texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(50)]
        ids, begin = words.encode(tb.texts_of(pa.array(texts)))
        for i, text in enumerate(texts):
            assert ids[begin[i] : begin[i + 1]].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, best_fit.END], text
