"""Text labels and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(name: Column, number: Column, sep: str = "") -> Column:
    """``name`` + ``sep`` + ``number`` in plain decimal."""
    return F.concat(name, F.lit(sep), number.cast("string"))


def prefixed(prefix: str, number: Column) -> Column:
    """A fixed prefix followed by ``number`` in plain decimal."""
    return F.concat(F.lit(prefix), number.cast("string"))


def shortest_double(x: Column) -> Column:
    """A double as the shortest plain decimal that reads back to the same value.

    At least one digit follows the point ('25.0', '0.1'), and there is never an exponent.
    NaN is written 'NaN', infinities 'Infinity' and '-Infinity'.
    """
    text = x.cast("string")  # shortest digits, but large and small values as 1.25E10

    def part(n: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", n)

    digits = F.concat(part(2), F.when(part(3) != "0", part(3)).otherwise(""))
    exponent = part(4).try_cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest != "", rest).otherwise("0"))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), text).when(exponent >= 0, large).otherwise(small)
