"""Column expressions that several corpus jobs share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: the only characters that separate words or pad lines.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII text takes the fast built-in."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def text_or_empty(text: Column) -> Column:
    """NULL text counts as empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")
