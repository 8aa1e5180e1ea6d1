"""Mixing sources to target weights by capped water-filling.

All sources share an amount of words in proportion to their weights, but none
may repeat its documents more than ``max_epochs`` times.  Sources above that
cap are clamped to it and the excess goes to the others in proportion to their
weights, until none is above.  A source's target is then met with whole
repetitions of all its documents and a seeded selection of documents for the
rest; one document at the edge of the selection is taken in part, so a source
meets its target even if one long document makes up most of it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourcost.llm.quality_rules import SPACE
from labourcost.llm.stored import stored
from labourcost.operators.joins import join_dimension

BUCKET_BITS = 12


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the words each is to give, ``target``.

    Each round clamps the sources whose share exceeds their cap; only sums
    leave the cluster.  Targets add up to the total size unless every source
    is clamped.
    """
    cap, total = F.col("source_size") * F.lit(float(max_epochs)), None
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("weights"),
            F.count(F.when(above, 1)).alias("clamped"),
        ).first()
        total = row["total"] or 0
        if row["clamped"] == clamped or not row["weights"]:
            break
        clamped, level = row["clamped"], max(level, (total - row["fixed"]) / row["weights"])
    level = level if row["weights"] else float("inf")
    share = F.col("weight") * F.lit(level)
    return sources.select("*", F.when(cap <= share, cap).otherwise(share).alias("target"))


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id``, ``source``, words in the text (``size``) and the document's place ``_u`` in its source's order."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), ""))
    return docs.select("doc_id", "source", words.cast("bigint").alias("size"), _place(seed))


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_u")


def repetitions(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How each source meets its target.

    Adds to ``targets``: ``_whole`` repetitions of everything, one more of all
    documents placed before ``_cut``, and ``_part`` of those placed at it.
    Places are summed in 4,096 ranges first, so only the range that holds the
    cut is ordered document by document.
    """
    plan = targets.select(
        "*",
        F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("bigint").alias("_whole"),
    )
    rest = F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))
    plan = plan.select("*", F.when(rest >= 0.5, rest).alias("_rest"))
    bucket = F.shiftright("_u", 64 - BUCKET_BITS).alias("_bucket")
    open_plan = plan.where("_rest is not null").select(F.col("source").alias("_s"), "_rest")

    def first_reaching(sums: DataFrame, key: str, need: str) -> DataFrame:
        """The first ``key`` of each source at which the running sum reaches ``need``, and the sum before it."""
        order = Window.partitionBy("source").orderBy(key)
        return (
            sums.withColumn("_before", F.sum("_n").over(order) - F.col("_n"))
            .where((F.col("_before") < F.col(need)) & (F.col("_before") + F.col("_n") >= F.col(need) - 0.5))
            .groupBy("source")
            .agg(F.min(F.struct(key, "_n", "_before", need)).alias("_at"))
        )

    sums = sizes.where("size > 0").groupBy("source", bucket).agg(F.sum("size").alias("_n"))
    sums = sums.join(open_plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    ranges = first_reaching(sums, "_bucket", "_rest").select(
        F.col("source").alias("_s"), "_at._bucket", (F.col("_at._rest") - F.col("_at._before")).alias("_left")
    )
    inside = join_dimension(
        sizes.where("size > 0").select("source", "_u", "size", bucket.alias("_b")),
        stored(ranges, "mixing-ranges"),
        F.col("source").eqNullSafe(F.col("_s")) & (F.col("_b") == F.col("_bucket")),
    )
    places = inside.groupBy("source", "_u", "_left").agg(F.sum("size").alias("_n"))
    cuts = first_reaching(places, "_u", "_left").select(
        F.col("source").alias("_s"),
        F.col("_at._u").alias("_cut"),
        F.least(F.lit(1.0), (F.col("_at._left") - F.col("_at._before")) / F.col("_at._n")).alias("_part"),
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "_rest")


def _words_taken(size: Column) -> Column:
    extra = F.when(F.col("_u") < F.col("_cut"), size).when(
        F.col("_u") == F.col("_cut"), F.round(F.col("_part") * size).cast("bigint")
    )
    return size * F.col("_whole") + F.coalesce(extra, F.lit(0))


def cycled_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, NULL last, weigh ``weights`` over and over."""
    names = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    rows = names.rdd.zipWithIndex().map(lambda x: (x[0][0], float(weights[x[1] % len(weights)])))
    return docs.sparkSession.createDataFrame(rows, "source string, weight double")


def plan_mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source its target and how to meet it."""
    sizes = stored(sized(docs, seed), "document-sizes")
    known = weights.select(F.col("source").alias("_s"), "weight")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(known, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    targets = source_targets(stored(sources, "source-sizes"), max_epochs)
    return sizes, stored(repetitions(sizes, targets), "mixing-plan")


def mix_report(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken``,
    the words that the mix takes from it, repeats counted.

    NULL texts have size 0 and give nothing.  A NULL source is a source.
    Sources missing from ``weights`` get no share.  Repeated rows share one
    place in the order and are taken alike.  The same seed gives the same mix.
    """
    sizes, plan = plan_mix(docs, weights, max_epochs, seed)
    plan = plan.withColumnRenamed("source", "_s")
    return join_dimension(sizes, plan, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "size", "source_size", "target", _words_taken(F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, all columns kept.

    The one document per source that is taken in part keeps its first words,
    with the white space between them.
    """
    _, plan = plan_mix(docs, weights, max_epochs, seed)
    plan = plan.select(F.col("source").alias("_s"), "_whole", "_cut", "_part")
    rows = docs.select(F.struct("*").alias("document"), _place(seed))
    rows = join_dimension(rows, plan, F.col("document.source").eqNullSafe(F.col("_s")))
    full = F.col("_whole") + F.coalesce((F.col("_u") < F.col("_cut")).cast("int"), F.lit(0))
    at_cut = (F.col("_u") == F.col("_cut")) & (F.col("_part") > 0)
    whole = rows.select("document", F.explode(F.array_repeat(F.lit(0), full.cast("int")))).select("document.*")
    text = F.col("document.text")
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = text.rlike(r"^[\x20\x09-\x0D]").cast("int")
    count = F.round(F.col("_part") * (F.size(pieces) - leading)).cast("int")
    start = F.array_join(F.slice(pieces, 1, count + leading), "")
    part = rows.where(at_cut & text.isNotNull()).where(count > 0)
    return whole.union(part.select(F.col("document").withField("text", start).alias("document")).select("document.*"))
