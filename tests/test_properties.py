"""Properties checked on many random inputs against plain-Python statements of the rules."""

from __future__ import annotations

import os
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from seatsense.functions.labels import normalize_age_label, normalize_gender_label
from seatsense.functions.rounding import percent_of, round_binary
from seatsense.operators import bookings, demand
from seatsense.sources.tables import read_table

# Characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
PIECES = ["0", "1", "2", "5", "9", "０", "２", "٣", "٠", "대", "s", "S", "+", "-", " ", "\t", "\u3000",
          "\xa0", "\u2003", "\u1680", "\u205f", "m", "M", "f", "F", "ale", "emale", "남", "여", "성", "Ｍ", "ß", "x", "😀", "", "ı"]


def _age(text):
    if text is None:
        return "None"
    s = text.strip(WHITE_SPACE)
    m = re.search(r"\d{2}", s)
    if m and m.group(0).endswith("0"):
        return m.group(0) + "대"
    return s


def _gender(text):
    if text is None:
        return "NONE"
    s = text.strip(WHITE_SPACE).upper()
    if s in ("M", "MALE", "남", "남성"):
        return "남성"
    if s in ("F", "FEMALE", "여", "여성"):
        return "여성"
    return s


def _random_labels(n, seed):
    """Made-up labels: random mixes of digits, spaces, letters and Korean in several scripts."""
    rnd = random.Random(seed)
    out = [None]
    for _ in range(n):
        out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 6))))
    return out


def test_label_rules_match_plain_python(spark):
    labels = _random_labels(3000, 11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "i int, t string")
    got = df.select("i", normalize_age_label(F.col("t")).alias("a"),
                    normalize_gender_label(F.col("t")).alias("g")).collect()
    for r in got:
        assert r["a"] == _age(labels[r["i"]]), repr(labels[r["i"]])
        assert r["g"] == _gender(labels[r["i"]]), repr(labels[r["i"]])


def test_label_rules_are_idempotent(spark):
    labels = _random_labels(2000, 5)
    df = spark.createDataFrame([(t,) for t in labels], "t string")
    once = df.select(normalize_age_label(F.col("t")).alias("a"), normalize_gender_label(F.col("t")).alias("g"))
    twice = once.select(normalize_age_label(F.col("a")).alias("a2"), normalize_gender_label(F.col("g")).alias("g2"),
                        "a", "g")
    assert twice.where("a <> a2 OR g <> g2").count() == 0


def test_binary_rounding_matches_python_round(spark):
    rnd = random.Random(3)
    values = [rnd.uniform(0, 12) for _ in range(5000)] + [k / 20 for k in range(0, 240)] + [0.15, 0.25, 0.35]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    for r in df.select("i", round_binary(F.col("v")).alias("r")).collect():
        assert r["r"] == round(values[r["i"]], 1), values[r["i"]]


def _half_away_tenths(num, den):
    q = Fraction(100 * num, den) * 10
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10


def test_percentages_round_exact_ratios_half_away(spark):
    rnd = random.Random(9)
    pairs = [(rnd.randint(0, 10**6), rnd.randint(1, 10**6)) for _ in range(3000)]
    pairs += [(1, 8), (3, 8), (5, 8), (7, 80), (23, 80), (1, 3), (2, 3), (0, 5), (5, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for r in df.select("n", "d", percent_of(F.col("n"), F.col("d")).alias("p")).collect():
        assert r["p"] == _half_away_tenths(r["n"], r["d"]), (r["n"], r["d"])


def test_demand_does_not_depend_on_partitioning(spark, data_root):
    slots = read_table(spark, os.path.join(data_root, "odd"), "reservation_slots")
    a = demand.time_slot_preference(slots.repartition(3)).collect()
    b = demand.time_slot_preference(slots.repartition(17, "slot_id")).collect()
    assert a == b


def test_party_counts_sum_to_successful_bookings(spark, data_root):
    res = read_table(spark, os.path.join(data_root, "odd"), "reservations")
    dist = bookings.party_size_distribution(res)
    assert dist.agg(F.sum("count")).first()[0] == bookings.filter_successful_bookings(res).count()
    visitors = bookings.monthly_visitors(res).agg(F.sum("total_visitors")).first()[0]
    expected = bookings.filter_successful_bookings(res).agg(F.sum("party_size")).first()[0]
    assert visitors == expected
