"""Fast byte-level BPE token ids."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache
from struct import pack

import tiktoken

from wanderlens.llm.texts import Remembered

RANKS = "byte_bpe_50k.tiktoken"
SETTINGS = "byte_bpe_50k.json"
# The tokenizer's own rule for cutting a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The cutting rule always starts a new piece at a space between two other
    characters, so the ids of a text are those of its parts between such
    spaces, which repeat and are remembered. A text that spells out a special
    token has that token's id there, as with the tokenizer itself. ``folder``
    holds the vocabulary (default: the environment variable TOKENIZER_DIR).
    """

    def __init__(self, folder: str | None = None):
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, SETTINGS), encoding="utf-8") as settings:
            added = {token["content"]: pack("<I", token["id"]) for token in json.load(settings)["added_tokens"]}
        self._added = added
        self._cut = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coder = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._coder = coder
        self._after_space = Remembered(lambda part: self._whole(" " + part), entries=600_000)

    def _whole(self, text: str) -> bytes:
        ids = self._coder.encode_ordinary(text)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        done, ids = 0, []
        for mark in self._cut.finditer(text):
            ids += [self._plain(text[done : mark.start()]), self._added[mark[0]]]
            done = mark.end()
        return b"".join([*ids, self._plain(text[done:])])

    def _plain(self, text: str) -> bytes:
        first, *rest = SAFE_CUT.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        self._after_space.trim()
        return self._whole(first) + b"".join(map(self._after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def token_ids(folder: str | None = None) -> TokenIds:
    """A process's own :class:`TokenIds`, kept with what it remembers from one task to the next."""
    return TokenIds(folder)
