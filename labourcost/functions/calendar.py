"""Calendar dates written as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """The date when ``text`` is a real calendar date written yyyy-MM-dd, else NULL.

    ``2019-02-30``, ``15/03/2019``, ``2019-2-3``, blanks and surrounding white
    space all give NULL; nothing raises, even with ANSI mode on.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(year: Column, month: Column) -> Column:
    """First day of the given year and month."""
    return F.make_date(year, month, F.lit(1))
