"""Price text to double, and the arithmetic on prices."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or NaN or
# Infinity with an optional sign.  Anything else ('n/a', '-', '12,5', '')
# is not a number.
_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\z"


def to_double(text: Column) -> Column:
    """Read price text as a double, null when it is not a number.

    Surrounding spaces are ignored.  The text is checked against a strict
    pattern first, because a plain cast also accepts forms such as '1d' or
    'inf' that are not numbers here, and fails under ANSI mode.
    """
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def daily_swing(high: Column, low: Column) -> Column:
    """High minus low: signed, not a percentage."""
    return high - low


def midpoint(a: Column, b: Column) -> Column:
    """Half the sum of two prices."""
    return (a + b) / 2


def is_number(x: Column) -> Column:
    """True for a double that is neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


# Values from here on are added as doubles: no price is that large.
_WIDE = 1e13


def is_finite(x: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    return is_number(x) & (F.abs(x) != F.lit(float("inf")))


def is_wide(x: Column) -> Column:
    """True for a finite value too large to be added as a decimal."""
    return is_finite(x) & (F.abs(x) >= F.lit(_WIDE))


def decimal_parts(x: Column) -> tuple[Column, Column]:
    """The first twelve decimals of ``x`` and the next twelve, null for values that are wide or not finite."""
    narrow = F.when(is_finite(x) & (F.abs(x) < F.lit(_WIDE)), x)
    first = narrow.try_cast("decimal(25,12)")
    return first, narrow.try_cast("decimal(37,24)") - first


def mean_of_sums(sums: tuple[Column, Column], wide: Column, n_finite: Column, n_nan: Column, n_pos: Column, n_neg: Column) -> Column:
    """A mean from the sums of `decimal_parts`, the sum of wide values, and how many values there are of each kind."""
    def total(c: Column) -> Column:
        # through text, so the decimal sum becomes the nearest double (a direct
        # cast divides a long by a power of ten and can round twice)
        return F.coalesce(c.cast("string").cast("double"), F.lit(0.0))

    inf = float("inf")
    return (
        F.when((n_nan > 0) | ((n_pos > 0) & (n_neg > 0)), F.lit(float("nan")))
        .when(n_pos > 0, F.lit(inf))
        .when(n_neg > 0, F.lit(-inf))
        .when(n_finite > 0, (total(sums[0]) + total(sums[1]) + wide) / n_finite)
    )


def exact_mean(x: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate: the arithmetic mean of the non-null values of ``x``.

    Values below 1e13 are added as decimals, in two sums: one of their first twelve
    decimals and one of the next twelve.  So the mean does not depend on how rows
    are split over tasks or in which order they are added.  Larger values are
    added as doubles, apart from the rest.  Each sum becomes the nearest double once.  NaN, or
    both infinities, give NaN; one infinity gives that infinity.  No value gives
    null.  With ``over`` the mean is taken over that window frame instead of
    a group.
    """
    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    def count(of: Column) -> Column:
        return agg(F.count(F.when(of, F.lit(1))))

    inf = F.lit(float("inf"))
    first, rest = decimal_parts(x)
    wide = F.coalesce(agg(F.sum(F.when(is_wide(x), x))), F.lit(0.0))
    return mean_of_sums((agg(F.sum(first)), agg(F.sum(rest))), wide, count(is_finite(x)), count(F.isnan(x)), count(x == inf), count(x == -inf))
