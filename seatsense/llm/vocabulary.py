"""A byte-level BPE vocabulary read from a tokenizer file, and how it splits text before merging."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import regex
from pyspark.sql import SparkSession

#: How byte-level BPE vocabularies of this family cut text into pieces that merges never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """``tokens`` maps ids to bytes, ``ids`` the reverse; ``merges`` maps a pair of ids to (rank, merged id)."""

    tokens: dict[int, bytes]
    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]

    def __post_init__(self) -> None:
        self._pieces = regex.compile(PIECES)
        names = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; special tokens written in it are pieces of their own."""
        if self._special is None or not self._special.search(text):
            return self._pieces.findall(text)
        found, at = [], 0
        for match in self._special.finditer(text):
            found += [*self._pieces.findall(text[at:match.start()]), match[0]]
            at = match.end()
        return found + self._pieces.findall(text[at:])


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that vocabulary files use for bytes.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_tokenizer_file(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer file in any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    """Read the JSON form of a byte-level BPE tokenizer without normalizer or prefix space."""
    data = json.loads(content)
    if data["model"]["type"] != "BPE" or data["pre_tokenizer"]["type"] != "ByteLevel" or data["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    letters = _byte_letters()
    ids = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items()}
    by_name = data["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(data["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[by_name[left], by_name[right]] = rank, by_name[left + right]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    tokens = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in special.items()}
    return Vocabulary(tokens, ids, merges, special)


def text_groups(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts, together up to about ``chars`` characters, so that memory stays bounded."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
