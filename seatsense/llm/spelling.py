"""Group the spelling variants of words: typing slips lead to the usual form they stand for.

Two words are near if one letter was inserted, deleted or replaced. Then their letter
counts differ by at most one surplus and one deficit, whatever the place of the letter. Words
are arranged in a trie of letter counts: its first levels count four coarse groups of letters,
the later ones single letters. A depth-first search walks pairs of branches and spends a
budget of one surplus and one deficit; the words of the leaves it reaches are compared.

The coarse levels spread the trie over the cluster: every word lives in the cell of its coarse
counts and visits the neighbouring cells that the budget allows. Each pair of cells meets in one
of them only, so counts and best forms from all cells add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.llm.storage import ship_package, stored
from seatsense.llm.vocabulary import text_groups

#: Words are runs of these letters, after A-Z are lowered.
LETTERS = regex.compile("[a-zÀ-ÿ]+")
MIN_LETTERS, MIN_TIMES = 5, 3
#: Letters from frequent to rare, so that the first levels of the trie branch most.
FREQUENT_FIRST = "etaonirshdlucmfwypvbgkjqxz"
COARSE = 4
CELL = [f"letters_{group}" for group in range(COARSE)]
#: One level for each plain letter, and one for the accented letters of each coarse group.
LEVELS = len(FREQUENT_FIRST) + COARSE
#: Pairs of branches, and bytes of candidate words, that are handled at once.
PAIRS_AT_ONCE, BYTES_AT_ONCE = 1 << 19, 1 << 23
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000


def _levels() -> np.ndarray:
    """The level that counts each letter, by Latin-1 code."""
    level = len(FREQUENT_FIRST) + np.arange(256) % COARSE
    level[np.frombuffer(FREQUENT_FIRST.encode(), np.uint8)] = np.arange(len(FREQUENT_FIRST))
    return level


LEVEL_OF = _levels()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every word of the texts; NULL text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for group in text_groups([t for t in batch.column(0).to_pylist() if t]):
                # Only ASCII letters of bytes are lowered.
                counts.update(LETTERS.findall("\n".join(group).encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, schema)
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, schema)

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words as Latin-1 bytes end to end, and how often each has the letters of each level."""

    def __init__(self, words: list[str]):
        raw = [w.encode("latin-1") for w in words]
        self.size = np.fromiter(map(len, raw), np.int64, len(raw))
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        at = np.repeat(np.arange(len(raw)), self.size) * LEVELS + LEVEL_OF[self.bytes]
        self.counts = np.bincount(at, minlength=len(raw) * LEVELS).reshape(-1, LEVELS)

    def coarse(self) -> np.ndarray:
        """Letters of each coarse group; every fourth level belongs to the same one."""
        return np.stack([self.counts[:, group::COARSE].sum(1) for group in range(COARSE)], 1)

    def padded(self, word: np.ndarray, width: int) -> np.ndarray:
        """The chosen words as rows of ``width`` bytes, padded with zeros."""
        column = np.arange(width)
        inside = column < self.size[word][:, None]
        return np.where(inside, self.bytes[np.where(inside, self.start[word][:, None] + column, 0)], 0)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words ``a`` and ``b`` of each row differ by one inserted, deleted or replaced letter."""
        swap = self.size[a] < self.size[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        found = np.zeros(len(a), bool)
        order = np.argsort(self.size[a], kind="stable")
        first = 0
        while first < len(order):
            # Words are taken in order of length, so a few very long ones don't widen all rows.
            last = first + max(1, BYTES_AT_ONCE // int(self.size[a[order[first]]] + 1))
            width = int(self.size[a[order[min(last, len(order)) - 1]]]) + 1
            rows = order[first:first + max(1, BYTES_AT_ONCE // width)]
            x, y = self.padded(a[rows], width), self.padded(b[rows], width)
            differ = x != y
            shifted = x[:, 1:] != y[:, :-1]
            after = np.arange(width - 1) >= differ.argmax(1)[:, None]
            found[rows] = np.where(self.size[a[rows]] == self.size[b[rows]], differ.sum(1) == 1, ~(shifted & after).any(1))
            first += len(rows)
        return found


class Trie:
    """The trie of the letter counts of some words; level by level, each node's children lie side by side."""

    def __init__(self, counts: np.ndarray, words: np.ndarray):
        order = np.lexsort(counts[words].T[::-1])
        self.words, rows = words[order], counts[words[order]]
        new = np.zeros(len(rows), bool)
        new[:1] = True
        begins = np.flatnonzero(new)
        self.first_child, self.count = [], []
        for level in range(LEVELS):
            new[1:] |= rows[1:, level] != rows[:-1, level]
            below = np.flatnonzero(new)
            self.first_child.append(np.r_[np.searchsorted(below, begins), len(below)])
            self.count.append(rows[below, level])
            begins = below
        self.first_child.append(np.r_[begins, len(rows)])


def _combinations(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every child of node ``x`` with every child of ``y``, for each pair of nodes, and the place of that pair."""
    wide, high = a[x + 1] - a[x], b[y + 1] - b[y]
    pair = np.repeat(np.arange(len(x)), wide * high)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
    return a[x][pair] + nth // high[pair], b[y][pair] + nth % high[pair], pair


def search(one: Trie, other: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words of both tries whose letter counts differ by at most one surplus and one deficit.

    Pairs of branches wait on a stack, deepest first, so memory stays bounded.
    """
    start = np.zeros(min(len(one.words), len(other.words), 1), np.int64)
    stack = [(0, start, start, start, start)]
    while stack:
        level, x, y, surplus, deficit = stack.pop()
        if len(x) > PAIRS_AT_ONCE:
            half = len(x) // 2
            stack += [(level, *(v[half:] for v in (x, y, surplus, deficit))), (level, *(v[:half] for v in (x, y, surplus, deficit)))]
            continue
        x, y, pair = _combinations(one.first_child[level], other.first_child[level], x, y)
        if level == LEVELS:
            yield one.words[x], other.words[y]
            continue
        more = one.count[level][x] - other.count[level][y]
        surplus, deficit = surplus[pair] + np.maximum(more, 0), deficit[pair] + np.maximum(-more, 0)
        within = (surplus <= 1) & (deficit <= 1)
        if within.any():
            stack.append((level + 1, x[within], y[within], surplus[within], deficit[within]))


def _neighbours() -> np.ndarray:
    """The cells that a word enters, as changes of its coarse counts: its own, and one of each two opposite ones."""
    unit = np.eye(COARSE, dtype=np.int64)
    return np.array([0 * unit[0], *unit, *(unit[i] - unit[j] for i in range(COARSE) for j in range(i + 1, COARSE))])


def _dealt(words: DataFrame) -> DataFrame:
    """Every word in its own cell and as a ``visitor`` in the neighbouring ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coarse = Letters(batch.column(0).to_pylist()).coarse()
            for k, change in enumerate(_neighbours()):
                cell = coarse + change
                there = pa.array((cell >= 0).all(1))
                visits = pa.array(np.full(len(cell), k > 0))
                yield pa.RecordBatch.from_arrays([*map(pa.array, cell.T), visits, *batch.columns], names).filter(there)

    names = [*CELL, "visitor", "word", "n"]
    return words.select("word", "n").mapInArrow(run, ", ".join(f"{c} long" for c in CELL) + ", visitor boolean, word string, n long")


def near_in_cell(cell: pa.Table) -> pa.Table:
    """For every word with near ones in this cell, how many there are and which is the most frequent."""
    words, n = cell["word"].combine_chunks(), cell["n"].to_numpy()
    letters = Letters(words.to_pylist())
    visitor = cell["visitor"].to_numpy()
    order = pc.sort_indices(cell, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(rank), np.int64), np.full(len(rank), len(rank))
    at_home = Trie(letters.counts, np.flatnonzero(~visitor))
    for others in (at_home, Trie(letters.counts, np.flatnonzero(visitor))):
        for a, b in search(at_home, others):
            if others is at_home:
                a, b = a[a < b], b[a < b]
            close = letters.one_edit_apart(a, b)
            for x, y in ((a[close], b[close]), (b[close], a[close])):
                near += np.bincount(x, minlength=len(near))
                np.minimum.at(best, x, rank[y])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.table({"word": words.take(pa.array(found)), "near": near[found], "form": words.take(pa.array(form)), "form_n": n[form]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and the most frequent near word as ``near_word`` and ``near_n``; ties go to the least word.

    ``words`` has distinct words (``word``) and how often they occur (``n``).
    """
    found = (_dealt(words).groupBy(*CELL).applyInArrow(near_in_cell, "word string, near long, form string, form_n long")
             .groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
             .select(F.col("word").alias("of"), "near", F.col("best.form").alias("near_word"), (-F.col("best.col1")).alias("near_n")))
    return (words.join(found, F.col("word") == F.col("of"), "left")
            .select("word", "n", F.coalesce("near", F.lit(0)).alias("n_near"), "near_word", "near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms that starts at each word.

    Every step at least doubles the count, so chains are short; each round doubles the steps taken.
    """
    steps = stored(forms.where(F.col("form").isNotNull()).select(F.col("word").alias("of"), F.col("form").alias("root")), "word-forms")
    while True:
        further = steps.select(F.col("of").alias("via"), F.col("root").alias("beyond"))
        steps = stored(steps.join(further, F.col("root") == F.col("via"), "left")
                       .select("of", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return forms.join(steps.drop("moved"), F.col("word") == F.col("of"), "left").withColumn("root", F.coalesce("root", "word")).drop("of")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_times: int = MIN_TIMES) -> DataFrame:
    """The words of ``text`` with the usual spelling each one stands for.

    Words are runs of Latin letters with A-Z lowered, of at least ``min_letters`` letters and found at
    least ``min_times`` times. ``form`` is the near word (one letter inserted, deleted or replaced) that occurs
    most, ties to the least in code-point order, if it occurs at least twice as often as the word; else NULL.
    Returns ``word``, ``form``, ``root`` (the last of the chain of forms, or the word itself), ``n``, ``n_near`` and
    ``form_n``. Texts that are NULL or hold no letters add nothing; repeated rows count each time; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = stored(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_times)), "words")
    usual = F.col("near_n") >= 2 * F.col("n")
    forms = stored(near_words(words).select("word", "n", "n_near", F.when(usual, F.col("near_word")).alias("form"),
                                            F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
