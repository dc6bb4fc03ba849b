"""Drop lines that many documents share, keeping each where it first occurs.

Lines are normalised, exploded and hashed to 128 bits; the distinct documents
of each hash are counted with map-side aggregation, so a line found in a third
of the corpus costs one row per task. Only the hashes over the threshold are
joined back, and each document is reassembled by line position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.columns import SPACES, ascii_lower, text_or_empty
from seatsense.llm.storage import packed, read_corpus, stored


def _lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n", -1)


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, text_key, pos and the 128-bit hash of every line long enough to count."""
    key = F.col("key")
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
            .select("doc_id", "text_key", "pos", ascii_lower(F.btrim("line", F.lit(SPACES))).alias("key"))
            .where(F.length(key) >= min_chars)
            .select("doc_id", "text_key", "pos",
                    F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


def mark_repeated_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Find each document's repeated lines and its text without them.

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case. Keys of at least ``min_chars`` code points held by at least
    ``min_documents`` different ``doc_id`` values lose all their lines except
    those of the smallest ``doc_id``.

    Returns one row per input row: ``doc`` (struct of all input columns),
    ``n_lines``, ``n_dropped`` and ``kept_text``. NULL or empty text is one
    empty line. Rows without a ``doc_id`` keep all lines and don't count as
    holders; rows that share a ``doc_id`` count as one holder.
    """
    keys = stored(_line_keys(docs, min_chars), "line-keys")
    repeated = stored(keys.groupBy("h1", "h2")
                      .agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper"))
                      .where(F.col("documents") >= min_documents)
                      .select("h1", "h2", "keeper"), "repeated-lines")
    dropped = (keys.join(repeated, ["h1", "h2"])
               .where(F.col("doc_id") != F.col("keeper"))
               .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("of_text"))
               .agg(F.collect_list("pos").alias("dropped")))
    rows = docs.select(packed(docs).alias("doc"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(dropped, (F.col("doc.doc_id") == F.col("id")) & (F.col("text_key") == F.col("of_text")), "left")
    split = joined.select("doc", "dropped", _lines(F.col("doc.text")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    numbered = split.select("doc", "dropped", "lines", F.size("lines").cast("long").alias("n_lines"),
                            F.when(F.col("dropped").isNotNull(), kept).alias("kept"))
    text = (F.when(F.col("kept").isNull(), text_or_empty(F.col("doc.text")))
            .otherwise(F.array_join(F.transform("kept", lambda i: F.col("lines")[i]), "\n")))
    return numbered.select("doc", "n_lines",
                           F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
                           text.alias("kept_text"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """The documents with shared lines removed; same columns, ``n_chars`` brought up to date."""
    marked = mark_repeated_lines(docs, min_documents, min_chars)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return marked.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, lines dropped and the SHA-256 of what is kept."""
    marked = mark_repeated_lines(read_corpus(spark, source_dir).select("doc_id", "text"))
    return marked.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
