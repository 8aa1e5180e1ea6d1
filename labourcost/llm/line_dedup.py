"""Dropping lines that repeat, exactly or nearly, across all documents.

Lines are compared in lower case by their letters, so dates, numbers and
punctuation do not tell them apart.  Two lines are linked if they are similar by
word-wise edit distance, and of all lines that are connected one occurrence is
kept.

No similar pair is missed.  An edit changes at most two of a line's pairs of
neighbouring words.  With all word pairs in one fixed order, two lines within d
edits therefore share one of the first 2 d + 1 of each, and lines that share one
are candidates.  The order puts pairs that begin with a long word first, as few
lines have them in common.

In a set of candidates every line is first compared with one of them.  Only
lines that this leaves unconnected are compared with each other, so the many
variants of one template do not produce all of their pairs.

Everything is a Spark expression or aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourcost.llm.components import connected_components
from labourcost.llm.stored import discard, stored

LONGEST = 15
FEW = 8
MARKS = 120


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` from 0 and the line's words in lower case, for lines with a letter."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    letters = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}]+", " "))
    lines = lines.select("doc_id", "line_no", F.explode(F.array(letters)).alias("letters"))
    return lines.where("letters <> ''")


def _signs() -> Column:
    """``letters`` with one character for each word, so that an edit distance counts words.

    Characters are numbered from 0x10000 by falling length of the word, then by its hash.
    """

    def code(word: Column) -> Column:
        short = F.lit(LONGEST) - F.least(F.length(word), F.lit(LONGEST))
        return F.lpad(F.hex(F.lit(0x10000) + short * 0x10000 + F.pmod(F.xxhash64(word), F.lit(0x10000))), 8, "0")

    return F.decode(F.unhex(F.array_join(F.transform(F.split("letters", " "), code), "")), "UTF-32")


def _marks() -> list[Column]:
    """``low`` and ``high``, 120 bits of which every word of ``signs`` flips one; ``words``, how many there are."""

    def flipped(first: int, last: int) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            at = F.pmod(F.hash(word), F.lit(MARKS))
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), at - first)
            return F.when(at.between(first, last), bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(F.split("signs", ""), F.lit(0).cast("bigint"), flip)

    half = MARKS // 2
    return [flipped(0, half - 1).alias("low"), flipped(half, MARKS - 1).alias("high"), F.length("signs").alias("words")]


def _most_edits(words: Column, least: float) -> Column:
    return F.floor(words * F.lit(1 - least) + 1e-9).cast("int")


def _may_be_similar(least: float) -> Column:
    """False only for lines ``a`` and ``b`` whose lengths or marks differ by more than the edits allowed can change."""
    most = _most_edits(F.greatest("words_a", "words_b"), least)
    flips = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    return (F.abs(F.col("words_a") - F.col("words_b")) <= most) & (flips <= most * 2)


def _files(least: float) -> Column:
    """Keys of which any two similar lines have one in common, from ``signs``.

    Below a similarity of 0.7 short lines may share no pair of neighbours, so there
    single words are the keys; each edit changes one of them.
    """
    words = F.split("signs", "")
    edits = F.floor(F.length("signs") * F.lit((1 - least) / least) + 1e-9).cast("int")
    if least < 0.7:
        parts, first = words, edits + 1
    else:
        pairs = F.length("signs") - 1
        parts = F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat(a, b))
        first = edits * 2 + 1
    return F.when(edits > 0, F.slice(F.sort_array(F.array_distinct(parts)), 1, first))


def _similar(a: str, b: str, least: float) -> Column:
    """Whether at least this share of the longer line's words stays under the edits that turn one into the other."""
    most = _most_edits(F.greatest(F.length(a), F.length(b)), least)
    near = F.abs(F.length(a) - F.length(b)) <= most
    return near & (F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0)


def similar_lines(docs: DataFrame, least: float) -> DataFrame:
    """Groups (``node``, ``component``) of the different lines of ``docs`` that are similar, by ``line_key``."""
    signs = _lines(docs).select(F.xxhash64("letters").alias("line_key"), _signs().alias("signs"))
    signs = stored(signs.dropDuplicates(["line_key"]), "line-signs")
    first, second = signs.toDF("a", "signs_a"), signs.toDF("b", "signs_b")
    filed = signs.select("line_key", F.explode(_files(least)).alias("part"))
    filed = filed.select("line_key", F.xxhash64("part").alias("file"))
    together = Window.partitionBy("file")
    filed = filed.select("*", F.count("*").over(together).alias("n"), F.min("line_key").over(together).alias("leader"))
    filed = stored(filed.where("n > 1"), "filed-lines")
    marked = stored(signs.select("line_key", *_marks()), "marked-lines")

    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.toDF(*[c if c == "file" else f"{c}_{name}" for c in lines.columns])

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.col("line_key_a").alias("a"), F.col("line_key_b").alias("b")).distinct()
        pairs = pairs.join(first, "a").join(second, "b")
        return stored(pairs.where(_similar("signs_a", "signs_b", least)).select("a", "b"), "similar-lines")

    led = filed.where(F.col("n") > FEW).where("line_key <> leader").select("line_key", "leader").distinct()
    led = led.toDF("line_key_a", "line_key_b").join(side(marked, "a"), "line_key_a").join(side(marked, "b"), "line_key_b")
    tied = verified(led.where(_may_be_similar(least)))
    families = connected_components(tied)
    left = filed.select("file", "line_key").join(marked, "line_key")
    left = left.join(families, F.col("line_key") == F.col("node"), "left")
    left = left.withColumn("family", F.coalesce("component", "line_key")).drop("node", "component")
    left = stored(left, "unconnected-lines")
    pairs = side(left, "a").join(side(left, "b"), "file")
    more = verified(pairs.where("line_key_a < line_key_b and family_a <> family_b").where(_may_be_similar(least)))
    groups = connected_components(tied.union(more))
    discard(signs, filed, marked, tied, families, left, more)
    return groups


def drop_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, and ``dropped_lines``, how many went, for every row of ``docs``.

    Of each group of connected lines the occurrence with the lowest ``doc_id``
    and line number stays.  Lines without a letter stay where they are.  A NULL
    text stays NULL and an empty one empty; a document may lose all its lines
    and is then empty.  Rows with the same ``doc_id`` and text are treated alike,
    those with the same ``doc_id`` and another text are documents of their own, and
    rows with a NULL ``doc_id`` are left as they are.
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    known = docs.where("doc_id.doc_id is not null")
    lines = _lines(known).select("doc_id", "line_no", F.xxhash64("letters").alias("line_key")).distinct()
    lines = stored(lines, "lines")
    different = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    different = stored(different.select("line_key", "first.*", "n"), "different-lines")
    groups = similar_lines(known, least)
    grouped = different.join(groups, F.col("line_key") == F.col("node"), "left").where("n > 1 or component is not null")
    grouped = grouped.select("line_key", "doc_id", "line_no", F.coalesce("component", "line_key").alias("component"))
    kept = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"))
    repeated = grouped.select("line_key", "component").join(kept, "component").select("line_key", "kept")
    gone = lines.join(repeated, "line_key").where(F.struct("doc_id", "line_no") != F.col("kept"))
    gone = gone.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return docs.join(gone, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id.doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("dropped_lines"),
    )
