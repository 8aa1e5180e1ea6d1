"""Clock-time parsing.

A clock time arrives as free text.  The rule applied everywhere:

* every double-quote character is removed first (exports sometimes quote the
  value twice);
* what is then NULL or empty is *missing*;
* otherwise the text must be exactly ``H:M`` or ``H:M:S``, each part one or
  two ASCII digits, hour 0-23, minute and second 0-59, seconds defaulting to 0;
* anything else (white space, fractions, ``24:00:00``, words) is *malformed*
  and is treated as missing by the lenient computation.

Parsing is split in two steps so that a DataFrame can hold the intermediate
parts in a column: :func:`clock_parts` runs the one regular-expression test
and splits the text, :func:`seconds_from_parts` does integer arithmetic on the
parts.  Both are JVM-side expressions inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor at the very start and end; Java's "$" would also match
# before a trailing line break.
CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?\z"


def clock_text(raw: Column) -> Column:
    """The clock text with every double quote removed (NULL stays NULL)."""
    return F.replace(raw, F.lit('"'), F.lit(""))


def clock_is_blank(raw: Column) -> Column:
    """True when the time is NULL or empty once quotes are removed."""
    return F.coalesce(clock_text(raw) == F.lit(""), F.lit(True))


def clock_parts(raw: Column) -> Column:
    """The hour, minute and optional second as an array of strings, or NULL when the shape is wrong."""
    text = clock_text(raw)
    return F.when(text.rlike(CLOCK_PATTERN), F.split(text, ":"))


def seconds_from_parts(parts: Column) -> Column:
    """Seconds after midnight from :func:`clock_parts`, NULL when missing or out of range."""
    hour = F.try_element_at(parts, F.lit(1)).cast("int")
    minute = F.try_element_at(parts, F.lit(2)).cast("int")
    second = F.coalesce(F.try_element_at(parts, F.lit(3)).cast("int"), F.lit(0))
    return F.when((hour <= 23) & (minute <= 59) & (second <= 59), hour * 3600 + minute * 60 + second)
