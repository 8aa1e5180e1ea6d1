"""Joining facts to a dimension of checked size.

A dimension (here the cleaned roster) is broadcast only after counting it:
the count reads at most ``max_rows + 1`` rows, so checking a huge table stops
early.  Under the bound every executor receives the dimension once and the
large side is joined where it lies, without a shuffle.  Over the bound the
join is left to the planner, which shuffles both sides by key, and adaptive
execution splits any skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 64 MB as a hashed relation for roster-shaped rows (id, branch,
# salary, two months).
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows."""
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``fact.join(dim, on, how)``, broadcasting ``dim`` when its row count is within the bound."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)
