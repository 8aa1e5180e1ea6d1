"""Near-duplicate documents by SimHash and anchor points of a covering code.

Two fingerprints that differ in at most ``d`` bits differ in at most one bit
in one of ``d // 2 + 1`` slices.  In each slice 15 bits are covered by the
Hamming code of that length: every value lies within one bit of exactly one
code word, its anchor.  The slice's other bits belong to the anchor as they
are.  A fingerprint has its home at its own anchor and is copied to the
anchors of every value one bit away, which are all anchors within the covering
radius plus that one bit at which a partner can have its home.  Comparing homes
with copies per anchor therefore finds every pair, and nothing is compared
across anchors.

Equal fingerprints are one node.  Where many different fingerprints share an
anchor, they are first tied to the anchor's smallest one, and the comparison
then skips pairs that already belong together, so a large family of near
copies does not produce all of its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.llm.components import connected_components
from labourcost.llm.simhash import BITS, as_long, fingerprint
from labourcost.llm.stored import stored
from labourcost.llm.words import map_texts, shingle_hashes, words

CODE_BITS = 15
CROWDED = 16


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every text; texts without words get 0."""

    def row(doc_id, text):
        yield doc_id, as_long(fingerprint(shingle_hashes(words(text), shingle_words)))

    return map_texts(docs, row, "doc_id bigint, fingerprint bigint")


def nearest_code_words() -> np.ndarray:
    """For each 15-bit value, the word of the Hamming code within one bit of it.

    Bits are numbered 1 to 15; in a code word the numbers of the set bits XOR
    to zero, so what they XOR to names the one bit to flip.
    """
    values = np.arange(1 << CODE_BITS, dtype=np.uint64)
    wrong = np.zeros_like(values)
    for bit in range(1, CODE_BITS + 1):
        wrong ^= np.where(values >> np.uint64(bit - 1) & np.uint64(1), np.uint64(bit), np.uint64(0))
    return np.where(wrong == 0, values, values ^ (np.uint64(1) << np.maximum(wrong, 1) - np.uint64(1)))


def _slices(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each slice."""
    n = max_bits // 2 + 1
    if BITS // n < CODE_BITS:
        raise ValueError(f"at most {2 * (BITS // CODE_BITS) - 1} differing bits can be searched")
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]


def with_anchors(prints: DataFrame, max_bits: int, copies: bool) -> DataFrame:
    """Rows of ``prints`` (``node``, ``fingerprint``, ``family``) once per slice at their home
    anchor, or with ``copies`` at every anchor they are copied to."""
    nearest, slices = nearest_code_words(), _slices(max_bits)
    code = np.uint64((1 << CODE_BITS) - 1)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (low, width) in enumerate(slices):
                inside = values >> np.uint64(low) & np.uint64((1 << width) - 1)
                flips = np.array([0, *(1 << i for i in range(width))] if copies else [0], np.uint64)
                near = inside[:, None] ^ flips
                near = np.sort(near & ~code | nearest[near & code], axis=1)
                first = np.ones(near.shape, bool)
                first[:, 1:] = near[:, 1:] != near[:, :-1]
                row, column = np.nonzero(first)
                own = part.take(pa.array(row))
                anchor = pa.array(near[row, column].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(np.full(len(row), k, np.int32)), anchor],
                    names=["node", "fingerprint", "family", "slice", "anchor"],
                )

    schema = "node bigint, fingerprint bigint, family bigint, slice int, anchor bigint"
    return prints.select("node", "fingerprint", "family").mapInArrow(rows, schema)


def _differ(x: str, y: str) -> Column:
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y)))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join distinct fingerprints into the groups of all pairs within ``max_bits``.

    ``prints`` holds distinct, non-null values ``fingerprint`` and any unique bigint ``node``;
    the links name nodes.
    """
    prints = prints.select("node", "fingerprint", F.col("node").alias("family"))
    homes = with_anchors(prints, max_bits, copies=False)
    crowded = stored(
        homes.groupBy("slice", "anchor")
        .agg(F.min(F.struct("node", "fingerprint")).alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > CROWDED)
        .select("slice", "anchor", F.col("first.node").alias("b"), F.col("first.fingerprint").alias("leader")),
        "crowded-anchors",
    )
    tied = None
    if not crowded.isEmpty():
        tied = stored(
            homes.join(crowded, ["slice", "anchor"])
            .where((F.col("node") != F.col("b")) & (_differ("fingerprint", "leader") <= max_bits))
            .select(F.col("node").alias("a"), "b"),
            "tied-fingerprints",
        )
        families = connected_components(tied)
        prints = prints.join(families, "node", "left").select(
            "node", "fingerprint", F.coalesce("component", "node").alias("family")
        )
    home = with_anchors(prints, max_bits, copies=False).toDF("a", "x", "family_a", "slice", "anchor")
    copy = with_anchors(prints, max_bits, copies=True).toDF("b", "y", "family_b", "slice", "anchor")
    links = (
        home.join(copy, ["slice", "anchor"])
        .where((F.col("a") < F.col("b")) & (F.col("family_a") != F.col("family_b")) & (_differ("x", "y") <= max_bits))
        .select("a", "b")
    )
    return links if tied is None else links.union(tied)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable over
    fingerprints that differ in at most ``max_bits`` bits.  NULL and blank texts
    have fingerprint zero and are grouped by it like any other; repeated rows
    stay; an empty table gives an empty result; other columns are ignored.
    A NULL ``doc_id`` is never a group's name while its group has another.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    # The first document of a family is most often its original and makes the best leader.
    ordered = distinct.orderBy(F.col("doc_id").asc_nulls_last())
    nodes = stored(ordered.select(F.monotonically_increasing_id().alias("node"), "*"), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(nodes, max_bits))
    grouped = nodes.join(groups, "node")
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = nodes.join(groups, "node", "left_anti").select("fingerprint", F.col("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id").union(alone)
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``.

    Rows are told apart by their place in the table, so of repeated rows one
    stays, and rows with a NULL ``doc_id`` are compared like any other; such a
    row stays only if its whole group has no ``doc_id``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = stored(rows, "numbered-documents")
    groups = near_duplicate_groups(
        rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")), shingle_words, max_bits
    )
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row").alias("order")
    members = rows.select("row", order).join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    kept = members.groupBy("component_id").agg(F.min("order").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
