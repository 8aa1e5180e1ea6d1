"""Connected groups of a graph given by its links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.llm.stored import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, links with a NULL end are ignored.  Returns one
    row (``node``, ``component``) per node that occurs in a link to another.

    Every round gives a node the smallest label among its neighbours, then the
    label of its label, so long chains shorten quickly.  Both steps are joins
    with partial aggregation: a node with many links needs no task of its own.
    """
    pairs = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = stored(labels.select("node", F.least("node", "b").alias("component")), "components")
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total is None or total == before:
            discard(both)
            return labels
        before = total
        seen = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("seen_by"))
            .agg(F.min("component").alias("seen"))
        )
        lower = labels.join(seen, labels.node == seen.seen_by).select(
            "node", F.least("component", "seen").alias("lower")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        shorter = stored(
            lower.join(jump, lower.lower == jump.via).select("node", F.least("lower", "beyond").alias("component")),
            "components",
        )
        discard(labels)
        labels = shorter
