"""Computing an expensive expression once per row.

Catalyst pushes a filter through a projection by copying the projected
expression into the predicate, and it may inline a projected expression into
every later reference.  For cheap arithmetic that is harmless; for regular
expressions it multiplies the work.  A column produced by a one-row ``inline``
generator is computed once: later filters and projections refer to the
generator's output and are never rewritten below it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_row(columns: dict[str, Column]) -> Column:
    """A generator that yields exactly one row holding the given named columns."""
    return F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
