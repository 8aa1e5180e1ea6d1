"""Finding benchmark passages in documents.

For every length that benchmark items have, windows of that many words are
fingerprinted with SimHash.  Fingerprints are cut into blocks, and each item is
filed under its own value of every block and all values up to two bits away, so an
item whose fingerprint lies within ``3 * blocks - 1`` bits of a window's is
always a candidate.  Similar windows lie much closer.  A text shorter than an item is
one window of its own length.  Candidates are verified by the exact weighted Jaccard
similarity of their word shingles, a shingle weighing as often as it occurs.

Windows that share no shingle with any item of their length have similarity zero
with all of them and are not fingerprinted.  Votes of the shingles' bits are running sums,
so overlapping windows cost one subtraction each.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.llm.simhash import BITS
from labourcost.llm.words import map_texts, shingle_hashes, words

SHINGLE = 5
BLOCKS = 8
BLOCK_BITS = BITS // BLOCKS
ITEMS_AT_ONCE = 5_000
REGION = 1 << 16
PAIRS_AT_ONCE = 1 << 22
FLIPS = [a | b for a in (0, *(1 << i for i in range(BLOCK_BITS))) for b in (0, *(1 << i for i in range(BLOCK_BITS)))]


def _window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingle hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    votes = np.zeros((len(hashes) + 1, BITS), np.int32)
    np.cumsum(bits, axis=0, out=votes[1:], dtype=np.int32)
    return np.packbits(2 * (votes[size:] - votes[:-size]) > size, axis=1, bitorder="little").view("<u8")[:, 0]


class ItemsOfOneLength:
    """Benchmark items of ``length`` words, filed by the blocks of their fingerprints."""

    def __init__(self, length: int, items: list[tuple[int, np.ndarray]]):
        self.length = length
        self.shingles = len(items[0][1])
        self.ids = [i for i, _ in items]
        self.counts = [Counter(h.tolist()) for _, h in items]
        self.prints = np.array([_window_prints(h, len(h))[0] for _, h in items], np.uint64)
        self.filed = np.zeros((BLOCKS, 1 << BLOCK_BITS, len(items)), bool)
        for block in range(BLOCKS):
            own = (self.prints >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)
            for flip in FLIPS:
                self.filed[block, own ^ flip, np.arange(len(items))] = True

    def matches(self, hashes: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """(item id, window start, similarity) of all windows at least ``least`` similar."""
        size = min(self.shingles, len(hashes))
        if size < least * self.shingles:
            return
        prints = _window_prints(hashes, size)
        at_once = max(1, PAIRS_AT_ONCE // len(self.ids))
        for first in range(0, len(prints), at_once):
            part = prints[first : first + at_once]
            close = np.zeros((len(part), len(self.ids)), bool)
            for block in range(BLOCKS):
                close |= self.filed[block, part >> np.uint64(block * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)]
            start, item = np.nonzero(close)
            near = np.bitwise_count(part[start] ^ self.prints[item]) < 3 * BLOCKS
            for s, k in zip((start[near] + first).tolist(), item[near].tolist(), strict=True):
                shared = (Counter(hashes[s : s + size].tolist()) & self.counts[k]).total()
                similarity = shared / (size + self.shingles - shared)
                if similarity >= least:
                    yield self.ids[k], s, similarity


def _regions(hits: np.ndarray, reach: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches of shingles that lie within ``reach`` of a hit, long ones in overlapping parts."""
    edges = np.flatnonzero(np.diff(hits) > 2 * reach) + 1
    for run in np.split(hits, edges):
        low, high = max(0, int(run[0]) - reach), min(end, int(run[-1]) + reach + 1)
        for start in range(low, high, REGION):
            yield start, min(high, start + REGION + reach)


def find_benchmark_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Benchmark passages in documents: ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``similarity``.

    One row per document and item, for the most similar window (the first of
    equals).  Texts and items are compared in lower case by their words.  Items
    of fewer than five words are one shingle, to be found as they are.  NULL and
    blank texts and items match nothing; repeated rows are reported each, equal
    items under each of their ids.  Items are taken in blocks of a fixed size,
    each held against all documents, so a benchmark of any size fits in memory.
    """
    found = None
    for block in _blocks(items):
        search = _search(block, least)

        def row(doc_id, text, search=search):
            return ((doc_id, *match) for match in search(text))

        rows = map_texts(docs, row, "doc_id bigint, item_id bigint, start_word bigint, n_words int, similarity double")
        found = rows if found is None else found.union(rows)
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items (id, text) in one or more blocks of about ``ITEMS_AT_ONCE``."""
    items = items.select("item_id", "text").where("text is not null")
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text.encode()) for r in part.toLocalIterator()]


def _search(items: list[tuple[int, bytes]], least: float) -> Callable[[bytes | None], Iterator[tuple]]:
    """A function that finds (item id, first word, words, similarity) of the items in a text."""
    by_length: dict[int, list] = {}
    for item_id, text in items:
        if tokens := words(text):
            by_length.setdefault(len(tokens), []).append((item_id, shingle_hashes(tokens, SHINGLE)))
    groups = [ItemsOfOneLength(n, found) for n, found in sorted(by_length.items())]
    long = [g for g in groups if g.length >= SHINGLE]
    short = [g for g in groups if g.length < SHINGLE]
    holders: dict[int, set[int]] = {}
    for k, group in enumerate(long):
        for shingle in set().union(*group.counts):
            holders.setdefault(shingle, set()).add(k)
    known = np.array(sorted(holders), np.uint64)
    low_bits = np.zeros(1 << 16, bool)
    low_bits[known & np.uint64(0xFFFF)] = True
    reach = max((g.shingles for g in long), default=1)

    def search(text):
        tokens = words(text)
        best: dict[int, tuple[float, int, int]] = {}

        def note(group, hashes, offset):
            for item, start, similarity in group.matches(hashes, least):
                found = similarity, -(offset + start), min(group.length, len(tokens))
                best[item] = max(best.get(item, (0.0, 0, 0)), found)

        for group in short:
            if len(tokens) >= group.length:
                note(group, shingle_hashes(tokens, group.length), 0)
        if len(tokens) >= SHINGLE and len(known):
            hashes = shingle_hashes(tokens, SHINGLE)
            hits = np.flatnonzero(low_bits[hashes & np.uint64(0xFFFF)])
            hits = np.array([i for i, h in zip(hits.tolist(), hashes[hits].tolist(), strict=True) if h in holders], int)
            if len(hits):
                for start, end in _regions(hits, reach, len(hashes)):
                    inside = hashes[hits[(hits >= start) & (hits < end)]].tolist()
                    for k in set().union(*(holders[h] for h in inside)):
                        if end - start >= min(long[k].shingles, len(hashes)):
                            note(long[k], hashes[start:end], start)
        for item, (similarity, start, length) in best.items():
            yield item, -start, length, similarity

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their ``doc_id``.

    Each row is judged where it lies; nothing is shuffled.
    """
    for block in _blocks(items):
        docs = docs.where(~_holds_item(block, least))
    return docs


def _holds_item(items: list[tuple[int, bytes]], least: float) -> Column:
    search = _search(items, least)

    def holds(texts: pa.Array) -> pa.Array:
        return pa.array([any(True for _ in search(text.as_py())) for text in texts], pa.bool_())

    return F.arrow_udf(holds, "boolean")(F.col("text").cast("binary"))
