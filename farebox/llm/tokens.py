"""Byte-level BPE token ids of whole texts, from a public tokenizer's JSON file."""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

# Contractions, then letters, digits or symbols with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder fails on several times as much white space in a row.
LONG_SPACE = re.compile(r"\s{100000}")


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts to the ids that the file's own tokenizer gives, and decodes them.

    Texts with the string of a special token (which becomes its id) or with very
    long white space go through that tokenizer, all others through a faster one.
    """

    def __init__(self, tokenizer_file: str):
        self._file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        symbol = _byte_of_symbol()
        # The id of a byte-level BPE token is also its rank among the merges.
        ranks = {bytes(symbol[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.size = max([*ranks.values(), *special.values()], default=-1) + 1
        self.pieces = [b""] * self.size
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self._encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _exact(self) -> Tokenizer:
        return Tokenizer.from_file(self._file)

    def ids(self, text: str) -> list[int]:
        """The ids of a text."""
        if self._special.search(text) or (len(text) >= 100_000 and LONG_SPACE.search(text)):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._encoding.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's byte order."""
        return array("I", self.ids(text)).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return self._encoding.decode(ids, errors="strict")


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    return TextEncoder(tokenizer_file)
