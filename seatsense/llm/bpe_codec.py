"""Encode text to BPE token ids and back, exactly, by dynamic programming over prefixes.

Every prefix of a piece of text has one BPE encoding, so it has one last token.
An automaton over the vocabulary lists the tokens that end at each position; a
token is the last one of that prefix if it is compatible with the last token of
the prefix before it, that is, if merging would never join something across
their boundary. Following the last tokens backwards gives the ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatsense.llm.columns import text_or_empty
from seatsense.llm.storage import packed, read_corpus, ship_package
from seatsense.llm.vocabulary import Vocabulary, parse_vocabulary, read_tokenizer_file, text_groups

#: Distinct pieces, and pairs of tokens, that a task remembers.
REMEMBERED = 300_000
ALWAYS = 1 << 40


class BpeCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for pair, (rank, _) in vocabulary.merges.items()}
        parts = {merged: (rank, pair) for pair, (rank, merged) in vocabulary.merges.items()}
        # What a token looks like at its left and right edge while it is being merged: each
        # edge symbol with the rank of the merge that ends it.
        self.left: dict[int, tuple[tuple[int, int], ...]] = {}
        self.right: dict[int, tuple[tuple[int, int], ...]] = {}
        for edges, side in ((self.left, 0), (self.right, 1)):
            for token in vocabulary.ids.values():
                chain, symbol, until = [], token, ALWAYS
                while True:
                    chain.append((symbol, until))
                    if symbol not in parts:
                        break
                    until, symbol = parts[symbol][0], parts[symbol][1][side]
                edges[token] = tuple(chain)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            if i not in parts or self._joins(*parts[i][1], parts[i][0]):
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()

    def _joins(self, left: int, right: int, rank: int) -> bool:
        """Whether two tokens stay whole next to each other until the merge of this rank."""
        return not any(self.ranks.get((a, b), ALWAYS) < min(rank, until_a) and self.ranks[a, b] <= until_b
                       for a, until_a in self.right[left] for b, until_b in self.left[right])

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may stand after ``left`` in an encoding."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > REMEMBERED:
                self.compatible.clear()
            known = self.compatible[left, right] = self._joins(left, right, ALWAYS)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of text."""
        whole = self.vocabulary.ids.get(piece)
        last: list[tuple[int, int]] = [(0, -1)] * (len(piece) + 1)
        done = 0
        for end, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            if done > end:
                continue
            before = last[end + 1 - size][1]
            if size == end + 1 or (before >= 0 and self._follows(before, token)):
                last[end + 1] = size, token
                done = end + 1
        if whole is not None and last[-1][1] < 0:
            return [whole]
        ids, at = [], len(piece)
        while at:
            size, token = last[at]
            if token < 0:
                raise ValueError("the vocabulary can't encode this text")
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        for group in text_groups(texts):
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            self.pieces |= {s: np.array([i], "<u4").tobytes() for s, i in self.vocabulary.special.items()}
            for text in group:
                pieces = self.vocabulary.pieces(text)
                for piece in set(pieces).difference(self.pieces):
                    self.pieces[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                yield np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(content: str) -> BpeCodec:
    """One codec per worker process, so that later tasks find it ready."""
    return BpeCodec(parse_vocabulary(content))


def _described(docs: DataFrame, tokenizer_file: str, fields: str, describe: Callable[[BpeCodec, np.ndarray], tuple]) -> DataFrame:
    """``doc`` (struct of all input columns but ``text``) and what ``describe`` tells of the text's ids, for every row."""
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(docs.sparkSession, tokenizer_file))
    rows = docs.select(packed(docs.drop("text")).alias("doc"), text_or_empty(docs["text"]).alias("text"))
    schema = StructType([rows.schema["doc"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            found = zip(*(describe(codec, ids) for ids in codec.encode(batch.column(1).to_pylist())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, f.type) for v, f in zip(found, list(arrow)[1:]))], arrow.names)

    return rows.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``text``; one row per input row.

    Returns ``doc`` (struct of all input columns but ``text``), ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, the text that these ids give back. Special tokens written in a text
    are encoded as such; none are added. NULL is empty and has no ids.
    """
    return _described(docs, tokenizer_file, "ids binary, decoded string", lambda codec, ids: (ids.tobytes(), codec.decode(ids)))


def encoding_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    return encoding_digests(read_corpus(spark, source_dir).select("doc_id", "text"), tokenizer_dir)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = _described(docs.select("doc_id", "text"), f"{folder}/byte_bpe_50k.json", "n_tokens long, ids_sha256 string, decoded_sha256 string",
                       lambda codec, ids: (len(ids), sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
    return coded.select("doc.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
