"""Customer reports: age and gender shares, the summary sentence and label audits.

The published shares follow a round-then-merge rule: users are first grouped
by their raw label (compared case-insensitively), each raw group's share is
rounded to one decimal, and only then are raw spellings standardised and the
rounded shares of spellings that standardise alike added up. So users
labelled M, male and F give 남성 66.6, not 66.7. The standardisers run once
per distinct raw label, after the aggregation, never per user.

Shares are carried as whole tenths of a percent (integers), so merging and
re-rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from seatsense.functions.labels import (FEMALE_LABEL, MALE_LABEL, clean_double, clean_integer, label_key,
                                        normalize_age_label, normalize_gender_label, strip_unicode, whole_number)
from seatsense.functions.rounding import percent_of
from seatsense.operators import bookings
from seatsense.session import materialize

# Summary sentence pieces, as the report prints them:
# "고객" (customer) stands in for the age label when there are no users;
# "{age} 고객의 방문이 가장 많고, " = "customers in {age} visit most, and ";
# even split / more women / more men; "parties of {n} are most common" / "party sizes vary".
NO_AGE_LABEL = "고객"
INSIGHT_LEAD = " 고객의 방문이 가장 많고, "
EVEN_TEXT = "남녀 고객이 고르게 방문하고 있어요."
FEMALE_TEXT = "여성 고객 비율이 높은 편이에요."
MALE_TEXT = "남성 고객 비율이 높은 편이에요."
PARTY_TEXT = "가장 많은 예약은 %d인 방문이에요."
NO_PARTY_TEXT = "다양한 인원대로 방문하고 있어요."
# Gender shares closer than this many percentage points count as an even split.
EVEN_GAP = 1.0


def _tenths_of_percent(count: Column, total: Column) -> Column:
    """``100 * count / total`` in whole tenths, rounded half away from zero (count >= 0)."""
    n = count.cast("decimal(38,0)")
    d = total.cast("decimal(38,0)")
    return F.when(total > 0, F.call_function("div", n * 2000 + d, d * 2).cast("long")).otherwise(F.lit(0))


def raw_label_shares(users: DataFrame, column: str) -> DataFrame:
    """Step 1: users per raw label (case-insensitive, untrimmed; NULL a group).

    Returns ``spelling`` (smallest raw spelling of the group), ``users`` and
    ``tenths`` (rounded share of all users in tenths of a percent).
    """
    grouped = materialize(users.groupBy(label_key(F.col(column)).alias("_key"))
                          .agg(F.min(column).alias("spelling"), F.count(F.lit(1)).alias("users")))
    total = grouped.agg(F.sum("users").alias("_total"))
    return (grouped.crossJoin(F.broadcast(total))
            .select("spelling", "users", _tenths_of_percent(F.col("users"), F.col("_total")).alias("tenths")))


def merged_label_shares(users: DataFrame, column: str, standardise, name: str) -> DataFrame:
    """Steps 2 and 3: standardise each spelling and add up the rounded shares."""
    raw = raw_label_shares(users, column)
    return (raw.groupBy(standardise(F.col("spelling")).alias(name))
            .agg((F.sum("tenths") / F.lit(10.0)).alias("ratio")))


def age_distribution(users: DataFrame) -> DataFrame:
    """Share of users per standard age label, by the round-then-merge rule, in label order."""
    return (merged_label_shares(users, "age_group", normalize_age_label, "age_group")
            .orderBy("age_group"))


def gender_distribution(users: DataFrame) -> DataFrame:
    """Share of users per standard gender label, by the round-then-merge rule, in label order."""
    return (merged_label_shares(users, "gender", normalize_gender_label, "gender")
            .orderBy("gender"))


def gender_share_pivot_of(gender_rows: DataFrame) -> DataFrame:
    """Female and male ratios as two columns of one row; 0.0 where a label is absent."""
    def share(label: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("gender") == label, F.col("ratio"))), F.lit(0.0))
    return gender_rows.agg(share(FEMALE_LABEL).alias("female_ratio"),
                           share(MALE_LABEL).alias("male_ratio"))


def gender_share_pivot(users: DataFrame) -> DataFrame:
    """Female and male shares of users, exactly one row."""
    return gender_share_pivot_of(gender_distribution(users))


def top_age_group_of(age_rows: DataFrame) -> DataFrame:
    """Label with the largest ratio (ties to the smallest label), stripped; '고객' if none."""
    best = age_rows.agg(F.min(F.struct((-F.col("ratio")).alias("neg"),
                                       F.col("age_group").alias("label"))).alias("best"))
    return best.select(F.coalesce(strip_unicode(F.col("best.label")), F.lit(NO_AGE_LABEL))
                       .alias("top_age"))


def top_age_group(users: DataFrame) -> DataFrame:
    """The age label with the largest share of users, exactly one row."""
    return top_age_group_of(age_distribution(users))


def gender_balance(female: Column, male: Column) -> Column:
    """Sentence on the gender split: even when the shares differ by under 1.0 (as doubles)."""
    return (F.when(F.abs(male - female) < F.lit(EVEN_GAP), F.lit(EVEN_TEXT))
            .when(female > male, F.lit(FEMALE_TEXT))
            .otherwise(F.lit(MALE_TEXT)))


def normalize_age_labels(users: DataFrame) -> DataFrame:
    """Every user's standard age label."""
    return users.select("user_id", normalize_age_label(F.col("age_group")).alias("age_label"))


def normalize_gender_labels(users: DataFrame) -> DataFrame:
    """Every user's standard gender label."""
    return users.select("user_id", normalize_gender_label(F.col("gender")).alias("gender_label"))


def clean_double_column(users: DataFrame, column: str = "age_group", default: float = 0.0) -> DataFrame:
    """A text column coerced to doubles with a default, per user."""
    return users.select("user_id", clean_double(F.col(column), default).alias("value"))


def clean_integer_column(users: DataFrame, column: str = "age_group", default: int = 0) -> DataFrame:
    """A column coerced to 64-bit integers with a default, per user: text is read, numbers lose their fraction."""
    fractional = isinstance(users.schema[column].dataType, FractionalType)
    clean = whole_number if fractional else clean_integer
    return users.select("user_id", clean(F.col(column), default).alias("value"))


def label_vocabulary_audit(users: DataFrame) -> DataFrame:
    """Every raw age and gender spelling, its standard label and how many users carry it.

    Both columns are stacked into (field, raw) pairs so the table is read
    once; the standardisers then run once per distinct spelling.
    """
    stacked = users.select(F.explode(F.array(
        F.struct(F.lit("age_group").alias("field"), F.col("age_group").alias("raw")),
        F.struct(F.lit("gender").alias("field"), F.col("gender").alias("raw")))).alias("p")).select("p.*")
    counted = stacked.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("users"))
    std = F.when(F.col("field") == "age_group", normalize_age_label(F.col("raw"))).otherwise(
        normalize_gender_label(F.col("raw")))
    return (counted.select("field", "raw", std.alias("standard"), F.col("users").cast("bigint").alias("users"),
                           F.coalesce(std != F.col("raw"), F.lit(True)).alias("changed"))
            .orderBy("field", F.col("raw").asc_nulls_first()))


def age_gender_cross_share(users: DataFrame) -> DataFrame:
    """Share of users per (standard age, standard gender) pair; each user counts once.

    Users are counted per raw (age, gender) pair first; the standardisers run
    on those distinct pairs, which are then merged by their standard labels.
    """
    raw = users.groupBy("age_group", "gender").agg(F.count(F.lit(1)).alias("users"))
    grouped = (raw.groupBy(normalize_age_label(F.col("age_group")).alias("age_label"),
                           normalize_gender_label(F.col("gender")).alias("gender_label"))
               .agg(F.sum("users").alias("users")))
    return (bookings.attach_total(grouped, "users")
            .select("age_label", "gender_label", F.col("users").cast("bigint").alias("users"),
                    percent_of(F.col("users"), F.col("_total")).alias("ratio"))
            .orderBy("age_label", "gender_label"))


def visitor_age_distribution(reservations: DataFrame, users: DataFrame) -> DataFrame:
    """Share of successful bookings by the booker's standard age label.

    Bookings are first reduced to one row per user (the shared walk-in account
    collapses map-side), then joined to users on ``user_id``: the join sees at
    most one row per user on each side, so no key is hot. Counts are then
    summed per raw age label, and only the distinct raw labels are standardised.
    """
    ok = bookings.filter_successful_bookings(reservations)
    per_user = ok.groupBy("user_id").agg(F.count(F.lit(1)).alias("bookings"),
                                         F.sum(F.col("party_size").cast("long")).alias("visitors"))
    joined = per_user.join(users.select("user_id", "age_group", F.lit(True).alias("_known")), "user_id", "left")
    per_raw = (joined.groupBy(F.col("_known").isNull().alias("_unknown"), "age_group")
               .agg(F.sum("bookings").alias("bookings"), F.sum("visitors").alias("visitors")))
    label = F.when(F.col("_unknown"), F.lit("None")).otherwise(normalize_age_label(F.col("age_group")))
    grouped = (per_raw.groupBy(label.alias("age_label"))
               .agg(F.sum("bookings").alias("bookings"), F.sum("visitors").alias("visitors")))
    return (bookings.attach_total(grouped, "bookings")
            .select("age_label", F.col("bookings").cast("bigint").alias("bookings"),
                    F.col("visitors").cast("bigint").alias("visitors"),
                    percent_of(F.col("bookings"), F.col("_total")).alias("ratio"))
            .orderBy("age_label"))


def visitor_channel_distribution(reservations: DataFrame, users: DataFrame) -> DataFrame:
    """Share of successful bookings by the booker's sign-up channel ('None' when unknown).

    Same shape as :func:`visitor_age_distribution`: bookings are reduced to one
    row per user before the join, so the walk-in account is not a hot key.
    Channels are compared as stored (trimmed of white space, upper-cased).
    """
    ok = bookings.filter_successful_bookings(reservations)
    per_user = ok.groupBy("user_id").agg(F.count(F.lit(1)).alias("bookings"),
                                         F.sum(F.col("party_size").cast("long")).alias("visitors"))
    channel = F.upper(strip_unicode(F.col("signup_channel")))
    joined = per_user.join(users.select("user_id", channel.alias("_channel")), "user_id", "left")
    grouped = (joined.groupBy(F.coalesce(F.col("_channel"), F.lit("None")).alias("channel"))
               .agg(F.sum("bookings").alias("bookings"), F.sum("visitors").alias("visitors")))
    return (bookings.attach_total(grouped, "bookings")
            .select("channel", F.col("bookings").cast("bigint").alias("bookings"),
                    F.col("visitors").cast("bigint").alias("visitors"),
                    percent_of(F.col("bookings"), F.col("_total")).alias("ratio"))
            .orderBy("channel"))
