"""The two rounding rules of the report.

* Measures computed from the data (means, shares, rates) are rounded from
  their exact value to one decimal, halves away from zero: 28.75 gives 28.8.
  Counts are shared exactly with integer arithmetic; means of per-slot
  ratios are carried as decimals.
* The preference score is computed in binary doubles and rounded by the exact
  binary value of the double, ties to even: 0.15 gives 0.1 and 0.25 gives 0.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept before the final rounding of a decimal mean. The mean of
# per-row decimals carries an error far below this, so snapping to it first
# turns an exact tie such as 28.75 back into a tie before rounding to one place.
SNAP_SCALE = 9


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def exact_ratio_rounded(num: Column, den: Column, factor: int = 1, scale: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, as a double.

    ``num`` and ``den`` are integers (``den > 0``); the rounding uses integer
    arithmetic on 38-digit decimals, so the result is exact however large the
    counts grow. NULL when ``den`` is not positive.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    step = 10 ** scale
    mag = _int_div(F.abs(n) * (2 * factor * step) + d, d * 2)
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(den > 0, signed.cast("double") / F.lit(float(step)))


def percent_of(num: Column, den: Column, scale: int = 1) -> Column:
    """Exact percentage ``100 * num / den`` rounded half away from zero; 0.0 if ``den <= 0``."""
    return F.coalesce(exact_ratio_rounded(num, den, 100, scale), F.lit(0.0))


def round_decimal_mean(total: Column, count: Column, scale: int = 1) -> Column:
    """Mean of decimals ``total / count`` rounded half away from zero; NULL if ``count`` is 0."""
    mean = total / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(F.round(mean, SNAP_SCALE), scale).cast("double"))


def round_half_away(value: Column, scale: int = 1) -> Column:
    """Round an exact (decimal or integer) value half away from zero, as a double."""
    return F.round(F.round(value.cast("decimal(38,18)"), SNAP_SCALE), scale).cast("double")


def round_binary(value: Column, scale: int = 1) -> Column:
    """Round a double by its exact binary value, ties to even (the rule of Python's ``round``)."""
    pattern = "0." + "0" * scale if scale > 0 else "0"
    return F.call_function("format_number", value, F.lit(pattern)).cast("double")
