"""Count the tokens of every document by merging all pieces of a batch at once.

The distinct pieces of a batch lie end to end in one array of symbols. In each
round every piece finds its lowest-ranked pair and merges all its occurrences,
simultaneously for all pieces; what is left when no pair merges are the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.columns import text_or_empty
from seatsense.llm.storage import packed, read_corpus, ship_package
from seatsense.llm.vocabulary import Vocabulary, parse_vocabulary, read_tokenizer_file, text_groups

#: Distinct pieces whose counts a task remembers.
REMEMBERED = 400_000
NO_MERGE = np.iinfo(np.int64).max


class Merger:
    """The merges of a vocabulary as sorted arrays."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = np.array([(left << 32) | right for left, right in vocabulary.merges] or [-1], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.results = np.array([*vocabulary.merges.values()] or [(0, 0)], np.int64)[order]
        self.first = np.array([vocabulary.ids.get(bytes([b]), 0) for b in range(256)], np.int64)

    def token_counts(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = sizes.copy()
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        ranks, merged = self._lookup(symbols, piece)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            counts[piece[starts]] = sizes
            going = np.repeat(lowest < NO_MERGE, sizes)
            symbols, piece, ranks, merged = symbols[going], piece[going], ranks[going], merged[going]
            if not len(symbols):
                break
            chosen = ranks == np.repeat(lowest, sizes)[going]
            # A run of one repeated symbol offers overlapping pairs: take every other one, from the left.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
            chosen &= (place - run_start) % 2 == 0
            symbols = np.where(chosen, merged, symbols)
            kept = ~np.r_[False, chosen[:-1]]
            symbols, piece = symbols[kept], piece[kept]
            ranks, merged = self._lookup(symbols, piece)
        return counts

    def _lookup(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each symbol with the next one of its piece."""
        ranks, merged = np.full(len(symbols), NO_MERGE), np.zeros(len(symbols), np.int64)
        wanted = (symbols[:-1] << 32) | symbols[1:]
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        hit = np.flatnonzero((self.pairs[place] == wanted) & (piece[1:] == piece[:-1]))
        ranks[hit], merged[hit] = self.results[place[hit]].T
        return ranks, merged


class TokenCounter:
    """Token counts of texts; remembers the pieces seen last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.merger = vocabulary, Merger(vocabulary)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        found = []
        for group in text_groups(texts):
            pieces = [self.vocabulary.pieces(text) for text in group]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known |= dict.fromkeys(self.vocabulary.special, 1)
            new = list(set().union(*pieces).difference(self.known))
            self.known.update(zip(new, self.merger.token_counts([p.encode() for p in new]).tolist()))
            found += [sum(map(self.known.__getitem__, p)) for p in pieces]
        return found


@lru_cache(maxsize=1)
def _counter(content: str) -> TokenCounter:
    """One counter per worker process, so that later tasks find it ready."""
    return TokenCounter(parse_vocabulary(content))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of ``text``; one row per input row.

    Returns ``doc`` (struct of all input columns but ``text``), ``n_bytes`` of the UTF-8 text and ``n_tokens``.
    No begin or end tokens are added; special tokens written in a text count as one. NULL is empty.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(docs.sparkSession, tokenizer_file))
    rows = docs.select(packed(docs.drop("text")).alias("doc"), text_or_empty(docs["text"]).alias("text"))
    schema = rows.select("doc", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            text = batch.column(1)
            sizes = pa.compute.binary_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counter.count(text.to_pylist()), pa.int64())], schema.names)

    return rows.mapInArrow(run, schema)


def token_count_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, source_dir).select("doc_id", "text")
    return count_tokens(docs, f"{folder}/byte_bpe_50k.json").select(
        "doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
