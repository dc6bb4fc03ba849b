"""Label standardisation and safe coercion, as column expressions.

All of it runs inside the JVM as built-in expressions: regular expressions in
Unicode mode (``(?U)``), so white space and decimal digits are recognised in
every script, not just ASCII.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard gender labels: 남성 (male) and 여성 (female), and the spellings that map to them
# after stripping and upper-casing.
MALE_LABEL = "남성"
FEMALE_LABEL = "여성"
MALE_SPELLINGS = ["M", "MALE", "남", "남성"]
FEMALE_SPELLINGS = ["F", "FEMALE", "여", "여성"]

# Suffix of a standard age label: "20대" is "in their twenties".
AGE_SUFFIX = "대"

# What a missing label becomes when it is turned into text.
NULL_AGE_LABEL = "None"
NULL_GENDER_LABEL = "NONE"

_STRIP = r"(?U)\A\s+|\s+\z"
_TWO_DIGITS = r"(?U)(\d{2})"
_INT_TEXT = r"(?U)\A[+-]?\d(?:_?\d)*\z"
_FLOAT_TEXT = (r"(?U)\A[+-]?(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)"
               r"(?:[eE][+-]?\d(?:_?\d)*)?\z")
_INF_TEXT = r"(?i)\A[+-]?inf(?:inity)?\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, derived by rule."""
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_UNICODE_DIGITS, _ASCII_DIGITS = _decimal_digit_table()


def strip_unicode(text: Column) -> Column:
    """Remove Unicode white space at both ends of a text."""
    return F.regexp_replace(text, _STRIP, "")


def ascii_digits(text: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(text, _UNICODE_DIGITS, _ASCII_DIGITS)


def normalize_age_label(label: Column) -> Column:
    """Standard age label of a free-form one.

    NULL gives 'None'. Otherwise the text is stripped; when its first two
    consecutive decimal digits end in ASCII '0' the label is those digits plus
    '대' ('20s' -> '20대', '100' -> '10대'), else the stripped text ('25').
    """
    stripped = strip_unicode(label)
    digits = F.regexp_extract(stripped, _TWO_DIGITS, 1)
    decade = F.when(digits.endswith(F.lit("0")), F.concat(digits, F.lit(AGE_SUFFIX)))
    return F.when(label.isNull(), F.lit(NULL_AGE_LABEL)).otherwise(F.coalesce(decade, stripped))


def normalize_gender_label(label: Column) -> Column:
    """Standard gender label: '남성', '여성' or the stripped, upper-cased text; NULL gives 'NONE'."""
    cleaned = F.upper(strip_unicode(label))
    return (F.when(label.isNull(), F.lit(NULL_GENDER_LABEL))
            .when(cleaned.isin(*MALE_SPELLINGS), F.lit(MALE_LABEL))
            .when(cleaned.isin(*FEMALE_SPELLINGS), F.lit(FEMALE_LABEL))
            .otherwise(cleaned))


def clean_double(text: Column, default: float = 0.0) -> Column:
    """The number a text denotes, else ``default``.

    Accepts decimal numbers with optional sign, fraction, exponent and single
    underscores between digits, in any script's digits, and infinities; NaN,
    NULL and any other text give ``default``.
    """
    s = strip_unicode(text.cast("string"))
    number = F.when(s.rlike(_FLOAT_TEXT),
                    F.regexp_replace(ascii_digits(s), "_", "").try_cast("double"))
    infinite = F.when(s.rlike(_INF_TEXT),
                      F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    value = F.coalesce(number, infinite)
    return F.when(F.isnan(value), F.lit(default)).otherwise(F.coalesce(value, F.lit(default)))


def whole_number(number: Column, default: int = 0) -> Column:
    """A number without its fraction (3.7 gives 3, -3.7 gives -3), else ``default``.

    NULL, NaN, infinities and values beyond 64 bits give ``default``.
    """
    return F.coalesce(number.try_cast("decimal(38,18)").try_cast("bigint"), F.lit(default).cast("bigint"))


def clean_integer(text: Column, default: int = 0) -> Column:
    """The integer a text denotes (optional sign, digits, single underscores), else ``default``.

    Text with a fraction, other characters, NULL, or a value beyond 64 bits
    gives ``default``. For columns that hold numbers, see :func:`whole_number`.
    """
    s = strip_unicode(text.cast("string"))
    number = F.when(s.rlike(_INT_TEXT),
                    F.regexp_replace(ascii_digits(s), "_", "").try_cast("bigint"))
    return F.coalesce(number, F.lit(default).cast("bigint"))


def status_is(status: Column, value: str, fold_case: bool = True) -> Column:
    """True when ``status`` equals ``value``; upper-cased first, never trimmed.

    With ``fold_case=False`` it is plain equality, which a JDBC source can
    evaluate in the database under its own collation.
    """
    return (F.upper(status) if fold_case else status) == F.lit(value)


def label_key(label: Column) -> Column:
    """Grouping key for labels compared case-insensitively, without trimming."""
    return F.upper(label)
