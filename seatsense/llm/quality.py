"""Quality rules: reject documents whose statistics are outliers for their language and source.

Each document gets a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate (mean and covariance of the
most concentrated share of documents) is found by repeated concentration
steps over all documents; each step is one aggregation of moments with map-side
combining. Estimates of small sources lean on those of their language and of all
documents, by a weight that falls steadily with their size. Documents far from the centre by Mahalanobis distance are rejected,
besides those that fail two fixed rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.batches import Words, mixed, per_document, repeated, slices
from seatsense.llm.storage import read_corpus, ship_package, stored

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80

#: Share of a group's documents that the estimates rest on.
CORE = 0.75
STEPS = 4
#: Documents that the estimate of the next wider group counts for: a source with as many
#: is judged half by its own estimate, a larger one more so.
WIDER_DOCUMENTS = 100
#: Squared distance from which a document is an outlier: the 99.99 % quantile of the
#: chi-square distribution with one degree of freedom for each of the six statistics.
CUTOFF = 27.86
#: Least standard deviation of each statistic, so that a rare harmless trait
#: (one licence line, a few symbols) is no outlier where most documents have none.
#: Sound documents repeat phrases far more often than they hold symbols.
FLOORS = {"length": 0.4, "word": 0.3, "symbols": 0.03, "lines": 0.05, "repeats": 0.13, "upper": 0.05}


def text_statistics(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in STATISTICS for one slice of documents."""
    words = Words(raw, offsets, lower=False)
    salt = mixed(np.arange(len(offsets), dtype=np.uint64))
    in_words = np.zeros(len(raw) + 1, np.int8)
    in_words[words.start] += 1
    np.subtract.at(in_words, words.end, 1)
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)

    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    newline = np.flatnonzero(raw == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    line_start = line_start[line_start < len(raw)]
    line_end = np.flatnonzero(edge[1:] | (raw == 10)) + 1
    line_end = line_end - (raw[line_end - 1] == 10)
    with_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[with_word], line_end[with_word]
    line_doc = np.searchsorted(offsets, line_start, "right") - 1
    _, later = repeated(words.stretch(line_start, line_end) ^ salt[line_doc])

    first, window = words.windows(3)
    twice, _ = repeated(window ^ salt[words.doc[first]])
    marked = np.zeros(len(words.start), bool)
    for i in range(3):
        marked[first[twice] + i] = True
    n = words.documents
    upper, lower = (raw >= 65) & (raw <= 90), (raw >= 97) & (raw <= 122)
    return {"n_words": words.counts(), "word_chars": per_document(in_words & _CODE_POINT[raw], offsets),
            "n_symbols": per_document(_SYMBOL[raw], offsets), "n_dup_lines": np.bincount(line_doc[later], minlength=n),
            "n_repeat_words": np.bincount(words.doc[marked], minlength=n),
            "n_upper": per_document(upper, offsets), "n_letters": per_document(upper | lower, offsets)}


def with_statistics(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and one column for each of STATISTICS, in one pass over the texts."""
    ship_package(docs.sparkSession)
    schema = docs.select(*columns, *[F.lit(0).cast("long").alias(c) for c in STATISTICS]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(raw, offsets) for _, raw, offsets in slices(batch.column(batch.num_columns - 1))]
            new = [pa.array(np.concatenate([r[c] for r in rows]) if rows else [], pa.int64()) for c in STATISTICS]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*columns, *STATISTICS])

    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def fails_base_rules(least_words: int = 50, most_repeats: int = 50) -> Column:
    """Too few words, or more than ``most_repeats`` percent of them in repeated three-word runs."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """The statistics made roughly normal: a logarithm for length, square roots for shares."""
    def root(count: str, of: str) -> Column:
        return F.sqrt(F.coalesce(F.try_divide(F.col(count).cast("double"), F.col(of)), F.lit(0.0)))

    return {"length": F.log1p(F.col("n_words").cast("double")),
            "word": F.coalesce(F.try_divide(F.col("word_chars").cast("double"), F.col("n_words")), F.lit(0.0)),
            "symbols": root("n_symbols", "word_chars"), "lines": root("n_dup_lines", "n_words"),
            "repeats": root("n_repeat_words", "n_words"), "upper": root("n_upper", "n_letters")}


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the group's ``centre`` under its ``inverse`` covariance."""
    gap = [F.col(c) - F.col("centre")[i] for i, c in enumerate(names)]
    return sum((gap[i] * gap[j] * F.col("inverse")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))),
               F.lit(0.0))


def _blended(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums and those of its wider groups.

    From the widest to the group itself, each estimate is mixed with the mixture so far;
    floors on the variances come last.
    """
    floors = np.square(list(FLOORS.values()))
    p = len(floors)
    for rows in moments:
        centres, inverses = [], []
        for levels in rows["levels"]:
            centre, spread = np.zeros(p), np.zeros((p, p))
            known = 0.0
            for level in levels:
                mean = np.asarray(level["sums"]) / level["n"]
                own = np.asarray(level["products"]).reshape(p, p) / level["n"] - np.outer(mean, mean)
                share = level["n"] / (level["n"] + known)
                centre, spread = centre + share * (mean - centre), spread + share * (own - spread)
                known = WIDER_DOCUMENTS
            centres.append(centre)
            inverses.append(np.linalg.inv(1.5 * spread + np.diag(floors)).ravel())
        yield pd.DataFrame({"of_group": rows["of_group"], "centre": centres, "inverse": inverses})


def _estimates(moments: DataFrame) -> DataFrame:
    """Estimates of all groups from their moments: sources (``lang/source``), languages (``lang``) and all documents (``*``)."""
    moments = stored(moments.select("of_group", F.struct("n", "sums", "products").alias("level")), "moments")
    language = moments.select(F.col("of_group").alias("lang_group"), F.col("level").alias("of_lang"))
    everything = moments.where(F.col("of_group") == "*").select(F.col("level").alias("of_all"))
    is_source = F.contains("of_group", F.lit("/"))
    wider = F.when(is_source, F.substring_index("of_group", "/", 1))
    levels = F.array_compact(F.array(F.when(F.col("of_group") != "*", F.col("of_all")), "of_lang", "level"))
    return (moments.join(language, wider == F.col("lang_group"), "left").crossJoin(F.broadcast(everything))
            .select("of_group", levels.alias("levels"))
            .mapInPandas(_blended, "of_group string, centre array<double>, inverse array<double>"))


def judge(statistics: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows from :func:`with_statistics`.

    The input needs ``lang`` and ``source``; NULL is a value like others. Every row that passes
    the base rules has a ``distance``, however few documents its source has. Rows that fail them
    are never kept and don't enter the estimates.
    """
    names, vector = list(FLOORS), _vector()
    lang, source = (F.coalesce(F.hex(c), F.lit("-")) for c in ("lang", "source"))
    rows = statistics.withColumns({"base_failed": fails_base_rules(), "_group": F.concat_ws("/", lang, source)})
    groups = F.array("_group", F.substring_index("_group", "/", 1), F.lit("*"))
    points = stored(rows.where(~F.col("base_failed")).select(F.explode(groups).alias("_group"), *[vector[c].alias(c) for c in names]),
                    "statistic-vectors")
    middle = points.groupBy(F.col("_group").alias("of_group")).agg(F.array(*[F.percentile_approx(c, 0.5) for c in names]).alias("centre"))
    eye = [F.lit(1 / v**2 if i == j else 0.0) for i, v in enumerate(FLOORS.values()) for j in range(len(names))]
    fit = stored(middle.select("of_group", "centre", F.array(*eye).alias("inverse")), "centres")
    for _ in range(STEPS):
        far = points.join(fit, F.col("_group") == F.col("of_group")).select("of_group", *names, _distance(names).alias("d"))
        edge = stored(far.groupBy(F.col("of_group").alias("edge_of")).agg(F.percentile_approx("d", CORE, 1000).alias("edge")), "edges")
        core = far.join(edge, F.col("of_group") == F.col("edge_of")).where(F.col("d") <= F.col("edge"))
        moments = core.groupBy("of_group").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in names]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"))
        fit = stored(_estimates(moments), "estimates")
    measured = rows.withColumns({c: vector[c] for c in names}).join(fit, F.col("_group") == F.col("of_group"), "left")
    distance = F.when(~F.col("base_failed"), _distance(names))
    return (measured.withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
            .drop(*names, "_group", "of_group", "centre", "inverse"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its text statistics, whether it fails the base rules, and whether it is kept."""
    docs = read_corpus(spark, source_dir)
    judged = judge(stored(with_statistics(docs, ["doc_id", "lang", "source"]), "text-statistics"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass; columns as in the input.

    Verdicts are joined back by ``doc_id`` and text, so rows that share an id are judged each by their own text.
    """
    keyed = docs.select("doc_id", "lang", "source", "text", F.xxhash64("text").alias("text_key"))
    verdicts = judge(stored(with_statistics(keyed, ["doc_id", "lang", "source", "text_key"]), "text-statistics"))
    bad = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_text"),
                                                F.col("lang").alias("bad_lang"), F.col("source").alias("bad_source"))
    same = (docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_text"])
            & docs["lang"].eqNullSafe(bad["bad_lang"]) & docs["source"].eqNullSafe(bad["bad_source"]))
    return docs.join(bad, same, "left_anti")
