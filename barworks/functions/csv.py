"""CSV field splitting as column expressions.

Lines never span rows, so a CSV line can be split with built-in string
functions and stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted run, in which two double quotes stand for one.  It never gives
# back what it has matched, so a field of any length needs no stack.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
# One field per match: a comma, then a quoted run and what follows it, or
# anything up to the next comma.  A comma is put in front of the line so that every
# field, the first included, starts with one, and an empty line still yields one
# (empty) field.
_FIELD_PATTERN = ",(" + _QUOTED + "[^,]*+|[^,]*+)"


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in ``line``."""
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def has_unclosed_quote(line: Column) -> Column:
    """True when ``line`` holds an odd number of double quotes."""
    return (quote_count(line) % 2) == 1


def _unquote(field: Column) -> Column:
    """Remove the enclosing quotes, undouble inner ones, and keep text after the closing quote."""
    inner = F.replace(F.regexp_extract(field, "^" + _QUOTED, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_replace(field, "^" + _QUOTED, "")
    return F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of string fields.

    Fields are never trimmed and empty fields are empty strings.  A field
    that starts with a double quote runs to its closing quote and on to the next
    comma; the enclosing quotes are removed and doubled quotes inside become one.  The result is
    null when the line holds an unclosed quote (an odd number of quotes).
    Lines without any quote, the common case, take the plain ``split`` path.
    """
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    n = quote_count(line)
    return F.when(n == 0, F.split(line, ",", -1)).when(n % 2 == 0, quoted)
