"""Find credentials in text: known patterns plus strings that look random.

Patterns are matched with regular expressions; besides, every long token is
scanned with a sliding window whose Shannon entropy is kept up to date from
character counts as the window moves. Tokens over the entropy limit of their
character class are reported unless an allow-list pattern explains them.
"""

from __future__ import annotations

from math import comb, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.llm.columns import text_or_empty
from seatsense.llm.storage import packed, read_corpus

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Tokens worth an entropy scan.
SHORTEST, WINDOW = 16, 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{SHORTEST},}}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Tokens that only look random: digits with separators (dates, phone and card
#: numbers), UUIDs, the sample keys of manuals, and words, names and paths: lower-case
#: letters alone are as varied in long words as in keys.
ALLOWED = (r"^[0-9+/_-]+$", r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example",
           r"^(?=.*[^A-Z])(?:[+/_-]*+(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9])))++[+/_-]*+$")
#: Character classes, narrowest first, and how many characters each has.
CLASSES = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16), (r"^[A-Z2-7]+$", 32), (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 36), (r"", 64))
#: Bits per character that a random window may fall short of what its class leads to expect.
MARGIN = 0.25
#: Spans are gathered in groups of so many, so a text with very many of them doesn't copy one ever longer list.
GROUP = 128
SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"


def _spans(text: Column, pattern: str, kind: str, rank: int, value: Column | None = None, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as spans in code points.

    Splitting the text on the pattern gives what stands between the matches, so
    adding up lengths gives each match's place. Matches whose value (the whole
    match, or the group ``value`` extracts) is shorter than ``least`` are dropped.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"),
                         (found if value is None else value).alias("value"))
    empty = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["found"].alias("found"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        spans = F.aggregate(group, F.struct(state["at"].alias("at"), empty.alias("spans")), add)
        return _let(spans, lambda new: F.struct(new["at"].alias("at"), F.array_append(state["groups"], new["spans"]).alias("groups")))

    grouped = _let(parts, lambda all_parts: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / GROUP).cast("int")),
                                                        lambda i: F.slice(all_parts, i * GROUP + 1, F.lit(GROUP))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(grouped, start, add_group, lambda s: F.flatten(s["groups"]))).otherwise(empty)


def expected_entropy(characters: int, length: int) -> float:
    """Mean Shannon entropy, in bits per character, of random strings over an alphabet of so many characters."""
    share = 1 / characters
    cost = sum(comb(length, n) * share**n * (1 - share)**(length - n) * n * log2(n) for n in range(2, length + 1))
    return log2(length) - characters * cost / length


def window_entropy(token: Column, longest: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, over all windows of the token.

    The state holds how often each character of the alphabet stands in the
    window, and the sum of ``n * log2(n)`` over them. A step counts the entering
    character in and the leaving one out, and corrects the sum by what changed.
    The window of a token shorter than ``longest`` is the token.
    """
    window = F.least(F.length(token), F.lit(longest))

    def cost(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    places = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    counts = F.array_repeat(F.lit(0), len(ALPHABET))
    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), places.alias("places"))

    def moved(state: Column, place: Column, by: int) -> Column:
        old = state["counts"][place]
        return F.struct(F.transform(state["counts"], lambda n, i: F.when(i == place, n + by).otherwise(n)).alias("counts"),
                        (state["total"] + cost(old + by) - cost(old)).alias("total"),
                        state["best"].alias("best"), state["places"].alias("places"))

    def leave(state: Column, i: Column) -> Column:
        return F.when(i >= window, moved(state, state["places"][F.greatest(i - window, F.lit(0))], -1)).otherwise(state)

    def rated(state: Column, i: Column) -> Column:
        bits = F.log2(window.cast("double")) - state["total"] / window
        best = F.when(i >= window - 1, F.greatest(state["best"], bits)).otherwise(state["best"])
        return F.struct(state["counts"].alias("counts"), state["total"].alias("total"), best.alias("best"),
                        state["places"].alias("places"))

    return F.aggregate(F.sequence(F.lit(0), F.length(token) - 1), start,
                       lambda state, i: _let(_let(moved(state, state["places"][i], 1), lambda s: leave(s, i)),
                                             lambda s: rated(s, i)),
                       lambda state: state["best"])


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _looks_random(token: Column) -> Column:
    """Whether a token's entropy is over the limit of its class and no allow-list pattern explains it."""
    place = F.least(F.length(token), F.lit(WINDOW)) - SHORTEST
    limit = F.coalesce(*[F.when(F.regexp_like(token, F.lit(pattern)), F.array(*[
        F.lit(expected_entropy(size, n) - MARGIN) for n in range(SHORTEST, WINDOW + 1)])[place]) for pattern, size in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(token, F.lit(pattern))
    return ~allowed & (window_entropy(token) >= limit)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add nothing to the input but ``known`` and ``spans``; one row per input row.

    The result holds ``doc`` (struct of all input columns), ``known`` (spans of
    the three patterns) and ``spans`` (those and the random-looking tokens that
    overlap none of them), each sorted by start, then by kind in the order
    assign, access, hex, entropy. Ends are exclusive; positions count code
    points. NULL or empty text has no spans.
    """
    text = F.col("text")
    rows = docs.select(packed(docs).alias("doc"), text_or_empty(docs["text"]).alias("text"))
    known = F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", 0, F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), 12),
        _spans(text, ACCESS, "access", 1), _spans(text, HEX, "hex", 2)))
    found = rows.select("doc", known.alias("known"), _spans(text, CANDIDATE, "entropy", 3).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
                    & _looks_random(t["found"]))
    return found.select("doc", "known", F.array_sort(F.concat("known", free)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many known secrets of each kind, their digest, and all spans."""
    found = scan_secrets(read_corpus(spark, source_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
