"""Token ids of whole texts, with each distinct word tokenized once per worker.

Where a text may be cut without changing its ids depends on the tokenizer, so that is
read from its settings. Texts of a tokenizer with other settings are never cut.
"""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

from grovecart.llm.textblocks import LOWER, WHITESPACE, Block

#: Word pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_500_000

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
# ASCII punctuation but for the apostrophe, which the tokenizer may join to letters.
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


# Last bytes of the white space characters beyond ASCII.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

#: Folds case, drops white space and takes words, single digits and runs of marks.
FOLDED_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Keeps every byte; white space only ever begins a token.
SPACED_WORDS = {
    "normalizer": None,
    "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
}


def cutting_rule(tokenizer: str) -> str:
    """``folded``, ``spaced`` or ``whole``: how texts may be cut for a tokenizer given as JSON."""
    settings = json.loads(tokenizer)
    plain = all(
        t["content"].startswith("<|") and not (t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \t\n\v\f\r"))
        for t in settings["added_tokens"]
    )
    if not plain or settings["truncation"] or settings["padding"] or settings["model"]["type"] != "BPE":
        return "whole"
    for name, rule in (("folded", FOLDED_WORDS), ("spaced", SPACED_WORDS)):
        if all(settings[part] == rule[part] for part in rule):
            return name
    return "whole"


class WordIds:
    """Token ids of whole texts, with each distinct part tokenized once per worker.

    A ``folded`` tokenizer never joins characters across white space, nor a letter with
    the punctuation after it, so a text's ids are those of its parts. It also folds
    case, so parts are compared in lower case. Neither cut nor case is touched in a
    block that may hold one of its special tokens, which start with ``<|``. For a
    ``spaced`` one, each part is a word with the white space before it. Otherwise a part
    is a whole text, and none is remembered.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.rule = cutting_rule(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # ascending hashes of words
        self.place = np.zeros(0, np.int64)  # of each, in offsets
        self.offsets = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in found]) + self.offsets[-1]
        place = np.arange(len(words)) + len(self.offsets) - 1
        self.offsets = np.append(self.offsets, ends)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)

    def folded_parts(self, block: Block) -> tuple[Block, np.ndarray, np.ndarray]:
        """The block as its parts are compared, and where each part starts and ends."""
        special = b"<|" in block.data.tobytes()
        block = block if special else Block(block.first, LOWER[block.data], block.starts, block.ends)
        data, word = block.data, ~WHITESPACE[block.data]
        begins = word.copy()
        begins[1:] &= ~word[:-1] | (_LETTER[data[:-1]] & _PUNCTUATION[data[1:]] & (not special))
        stops = word.copy()
        stops[:-1] &= ~word[1:] | begins[1:]
        return block, np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def spaced_parts(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Where each part starts and ends: a text is cut before white space that follows none."""
        data = block.data
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = WHITESPACE[data[1:]] & ~(WHITESPACE | _MAY_END_SPACE)[data[:-1]]
        # The line feeds around texts belong to none.
        cut[block.starts] = cut[block.ends] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        inside = np.zeros(len(data) + 1, bool)
        inside[block.starts[block.ends > block.starts]] = True
        between = np.isin(start, block.ends) & ~inside[start]
        return start[~between], end[~between]

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end_id``, and where each text ends."""
        if self.rule == "folded":
            block, start, end = self.folded_parts(block)
        elif self.rule == "spaced":
            start, end = self.spaced_parts(block)
        else:
            self.forget()
            filled = block.ends > block.starts
            start, end = block.starts[filled], block.ends[filled]
        data = block.data
        hashes, first, inverse = np.unique(block.hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            text = data.tobytes()
            self.learn(hashes[new], [text[a:b].decode(errors="replace") for a, b in zip(start[first[new]], end[first[new]])])
        place = self.place[np.searchsorted(self.known, hashes)][inverse]
        size = self.offsets[place + 1] - self.offsets[place]
        before = np.cumsum(size) - size
        flat = self.ids[np.repeat(self.offsets[place] - before, size) + np.arange(size.sum())]
        row = block.row_of(start)
        ends = np.cumsum(np.bincount(row, size, block.rows).astype(np.int64) + 1)
        out = np.full(ends[-1], end_id, np.uint32)
        out[np.arange(len(flat)) + np.repeat(row, size)] = flat
        return out, ends


_encoders: dict[str, WordIds] = {}


def encoder_for(tokenizer: str) -> WordIds:
    """This worker's encoder for a tokenizer given as JSON; it outlives the task."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = WordIds(tokenizer)
    return _encoders[tokenizer]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
