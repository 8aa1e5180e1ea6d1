"""Decoding one line of a CSV export as Spark column expressions.

The exports mix three dialects on a single file: plain lines, lines with every
field quoted, and lines quoted whole as one field with inner quotes doubled.
A line is therefore parsed as CSV (comma separator, ``"`` quoting, ``""`` for
a quote inside quotes); when that yields exactly one field, the field's value
is parsed as CSV again.  A line whose quoting does not follow that grammar is
malformed.

The grammar is two regular expressions evaluated by the JVM: one validates a
whole line, the other lists its fields.  Possessive quantifiers keep matching
linear and free of deep recursion even on very long junk lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.functions.staging import one_row

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
LINE_PATTERN = r"\A" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# A field starts at the beginning of the line or right after a comma.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^",]*+)'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def well_quoted(text: Column) -> Column:
    """True when the text is a sequence of plain or properly quoted CSV fields."""
    return text.rlike(LINE_PATTERN)


def split_fields(text: Column) -> Column:
    """The decoded field values of a well-quoted CSV line, as an array of strings."""
    return F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1)), _unquote)


def decode_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``_empty``, ``_quoting_ok`` and ``_fields`` describing each export line.

    ``_fields`` holds the values after the second parse when the first parse
    gave a single field, and is NULL when the quoting is malformed.  Each
    regular expression runs once per line: the steps are separated by one-row
    generators.
    """
    text = lines.select("*", one_row({"_text": strip_carriage_return(F.col(column))}))
    outer = text.select(
        "*", one_row({"_outer": split_fields(F.col("_text")), "_outer_ok": well_quoted(F.col("_text"))})
    )
    nested = F.size(F.col("_outer")) == 1
    inner = F.col("_outer")[0]
    decoded = outer.select(
        *lines.columns,
        (F.col("_text") == "").alias("_empty"),
        one_row(
            {
                "_fields": F.when(nested, split_fields(inner)).otherwise(F.col("_outer")),
                "_quoting_ok": F.col("_outer_ok") & (~nested | well_quoted(inner)),
            }
        ),
    )
    return decoded.withColumn("_fields", F.when(F.col("_quoting_ok"), F.col("_fields")))


INTEGER_PATTERN = r"\A-?[0-9]+\z"
MONEY_PATTERN = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"


def is_integer(text: Column) -> Column:
    """True for a whole number that fits BIGINT."""
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_money(text: Column) -> Column:
    """True for a decimal number with at most two fraction digits that fits DECIMAL(18,2)."""
    return F.coalesce(text.rlike(MONEY_PATTERN) & text.try_cast("decimal(18,2)").isNotNull(), F.lit(False))


def blank_or(predicate, text: Column) -> Column:
    return (text == "") | predicate(text)
