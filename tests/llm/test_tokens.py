"""Ids of whole texts equal those of the tokenizer itself, whatever its settings."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from grovecart.llm.textblocks import blocks
from grovecart.llm.tokens import WordIds, cutting_rule, tokenizer_path

PIECES = [
    "the", "Don't", "we'll", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "　", "\u0085", "\x1f", "é", "é", "日本",
    "123", "4", "!!", "...", "-", "'s", "<|endoftext|>", "<|", "İ", "ß", "😀", "a", "_", "\x00",
]


def without_case(text: str) -> str:
    """The settings of a tokenizer that folds case but is otherwise like the one given."""
    return json.dumps(json.loads(text) | {"normalizer": {"type": "Lowercase"}})


@pytest.mark.parametrize(
    ("name", "change", "rule"),
    [("word_bpe_49k.json", str, "folded"), ("byte_bpe_50k.json", str, "spaced"), ("byte_bpe_50k.json", without_case, "whole")],
)
def test_ids_of_random_texts(name, change, rule):
    with open(tokenizer_path(name), encoding="utf-8") as file:
        settings = change(file.read())
    assert cutting_rule(settings) == rule
    draw = random.Random(5)
    texts = ["", None, " ", "\n", *("".join(draw.choices(PIECES, k=draw.randrange(25))) for _ in range(4000)), "x " * 5000]
    encoder, plain = WordIds(settings), Tokenizer.from_str(settings)
    for block in blocks(pa.array(texts, pa.string()), most=5000):
        ids, ends = encoder.encode(block, 1)
        found = [ids[a:b].tolist() for a, b in zip([0, *ends], ends)]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts[block.first : block.first + block.rows]]
