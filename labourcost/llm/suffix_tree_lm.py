"""Language model scores from a probabilistic suffix tree over words.

The symbols are the words seen in the texts to learn from, one symbol for all
others, and the end of a text.  Up to three words before a symbol are its
context.  A context becomes a state of the tree if its next-symbol distribution
differs enough from that of the context one word shorter, measured by how much
likelier it makes the texts.  Every distribution is smoothed with the shorter
context's; without context it is the plain count plus one.  A word is scored in
the longest state that fits.

Every sequence of words that occurs ``LEAST_COUNT`` times is told apart, however large
the corpus is, and the test above decides which contexts stay.
The tree lies in tables.  There each sequence of words has a weight, such that the
weights of all sequences in a text add up to what contexts change in its score.

Words that make up a millionth of all tokens and the ``MOST_SENT`` most frequent sequences
go to the tasks; occurrences of all others are joined by key, and none of
those keys is frequent enough to crowd a task.  Tasks also get a bitmap of fixed size
that rules out most keys without an entry in the table; it never rules out others.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.llm.stored import discard, stored
from labourcost.llm.words import words

DEPTH = 3
FREQUENT_SHARE = 1e-6
LEAST_COUNT = 5
SLOT_BITS = 27
MOST_SENT = 2_000_000
SLOT_SHIFTS = (64 - SLOT_BITS, 64 - 2 * SLOT_BITS)
GAIN = 10.0
SMOOTHING = 1.0
WORDS_AT_ONCE = 300_000
SYMBOLS_AT_ONCE = 500_000
TEXTS_AT_ONCE = 500
ROWS_AT_ONCE = 2_000
END = b"\n"


def count_words(docs: DataFrame, learned_from: Column) -> DataFrame:
    """Every word of ``docs`` with its ``count`` in the rows to learn from, ends of texts included."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {END: 0}
        for part in parts:
            for text, learn in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                found = words(text.as_py())
                if learn:
                    counts[END] = counts.get(END, 0) + 1
                    for word in found:
                        counts[word] = counts.get(word, 0) + 1
                else:
                    for word in found:
                        counts.setdefault(word, 0)
                if len(counts) >= WORDS_AT_ONCE:
                    yield _counted(counts)
                    counts = {}
        yield _counted(counts)

    texts = docs.select(F.col("text").cast("binary"), F.coalesce(learned_from, F.lit(False)))
    found = texts.mapInArrow(batches, "word binary, count bigint")
    return found.groupBy("word").agg(F.sum("count").alias("count"))


def _counted(counts: dict[bytes, int]) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "count"])


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of sequences, from the keys of all their words but the last and of all but the first."""
    key = first * np.uint64(0x9E3779B97F4A7C15) + last
    key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ key >> np.uint64(29)


def sequences(keys: np.ndarray, places: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the sequences of 1 to ``most`` words that end at each symbol, and where they lie in one text.

    ``places`` are the symbols' numbers in their texts, from 0.
    """
    yield keys, places >= 0
    for length in range(2, most + 1):
        longer = np.zeros_like(keys)
        longer[1:] = _joined(keys[:-1], keys[1:])
        keys = longer
        yield keys, places >= length - 1


class Slots(NamedTuple):
    """A bitmap of the keys in a table, in which each key has two places."""

    bits: np.ndarray

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        found = self._filled(keys, SLOT_SHIFTS[0])
        at = np.flatnonzero(found)
        found[at] = self._filled(keys[at], SLOT_SHIFTS[1])
        return found

    def _filled(self, keys: np.ndarray, shift: int) -> np.ndarray:
        slot = keys >> np.uint64(shift) & np.uint64((1 << SLOT_BITS) - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def slots(table: DataFrame) -> Slots:
    places = [F.shiftrightunsigned("key", shift).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for shift in SLOT_SHIFTS]
    slot = F.col("slot")
    found = table.select(F.explode(F.array(*places)).alias("slot")).select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(0x7FFF)).alias("at"))
    rows = found.groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow()
    bits = np.zeros((1 << SLOT_BITS - 15, 1 << 12), np.uint8)
    for part, found_bits in zip(rows["part"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        bits[part] = np.frombuffer(found_bits, np.uint8)
    return Slots(bits.ravel())


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there.

    Each different key is searched once, in order: searches that jump about in a large
    table take several times as long as in one that fits the processor's cache.
    """
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    different, which = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, different), len(keys) - 1)[which]
    return at, keys[at] == wanted


def counted_sequences(texts: list[np.ndarray], known: Slots, length: int) -> pa.RecordBatch:
    """How often each sequence of ``length`` words whose parts ``known`` may have occurs in texts given by their words' keys.

    Sequences come in the order of their own keys, as unsigned numbers.
    """
    keys, places = np.concatenate(texts), np.concatenate([np.arange(len(text)) for text in texts])
    *_, (shorter, _), (found, inside) = sequences(keys, places, length)
    often = known.may_have(shorter)
    inside = inside & often
    inside[1:] &= often[:-1]
    at = np.flatnonzero(inside)
    _, first, counts = np.unique(found[at], return_index=True, return_counts=True)
    at = at[first]
    columns = [pa.array(shorter[at - 1].view(np.int64)), pa.array(shorter[at].view(np.int64)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, names=["context", "shorter", "count"])


def _in_ranges(counted: pa.RecordBatch, ranges: int) -> pa.RecordBatch:
    """The rows of :func:`counted_sequences` as one row of packed numbers for each of so many ranges of keys."""
    numbers = [column.to_numpy() for column in counted.columns]
    keys = _joined(numbers[0].view(np.uint64), numbers[1].view(np.uint64))
    starts = (np.arange(1, ranges) * (2.0**64 / ranges)).astype(np.uint64)
    cuts = np.array([0, *np.searchsorted(keys, starts), len(keys)])
    filled = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([column[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()) for column in numbers]
    return pa.RecordBatch.from_arrays([pa.array(filled), *packed], names=["range", *counted.schema.names])


def _added_up(packed: pa.Table) -> pa.Table:
    """All sequences in one range of keys that occur often enough, from rows of :func:`_in_ranges`."""
    context, shorter, count = (np.frombuffer(b"".join(packed[n].to_pylist()), np.int64) for n in ("context", "shorter", "count"))
    keys = _joined(context.view(np.uint64), shorter.view(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.add.reduceat(count[order], first)
    often = counts >= LEAST_COUNT
    at = order[first[often]]
    columns = [keys[first[often]].view(np.int64), context[at], shorter[at], counts[often]]
    return pa.table([pa.array(column) for column in columns], names=["key", "context", "shorter", "count"])


def count_sequences(texts: DataFrame, words_by_id: np.ndarray, known: Slots, length: int, ranges: int) -> DataFrame:
    """``key`` and ``count`` of the sequences of ``length`` words that occur often enough, with the keys
    ``context`` (all words but the last) and ``shorter`` (all but the first).

    ``known`` has the sequences one word shorter that occur often enough.  Most sequences
    are rare, so rather than a row for each, tasks exchange packed numbers, one row for each
    of ``ranges`` ranges of keys.  A range is added up at once.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in parts:
            for ids, rare in zip(part.column(0), part.column(1), strict=True):
                waiting.append(text_keys(words_by_id, ids, rare))
                size += len(waiting[-1])
                if size >= SYMBOLS_AT_ONCE:
                    yield _in_ranges(counted_sequences(waiting, known, length), ranges)
                    waiting, size = [], 0
        if waiting:
            yield _in_ranges(counted_sequences(waiting, known, length), ranges)

    seen = texts.where("learned").select("ids", "rare")
    seen = seen.mapInArrow(batches, "range bigint, context binary, shorter binary, count binary")
    return seen.groupBy("range").applyInArrow(_added_up, "key bigint, context bigint, shorter bigint, count bigint")


def add_contexts(known: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Learn the contexts that ``found`` (see :func:`count_sequences`) has.

    ``known`` has ``key``, ``count`` and ``log_p`` of sequences one word shorter, the
    last being the log-probability of their last word after the others.  Returns the
    same for ``found``, the ``weight`` of each ``key`` with its ``count``, and the stored
    tables that these two read.
    """
    totals = known.select(F.col("key").alias("context"), F.col("count").alias("total"))
    contexts = found.groupBy("context").agg(F.sum("count").alias("told")).join(totals, "context")
    contexts = contexts.select("context", "total", (F.col("total") - F.col("told") + SMOOTHING).alias("left"))
    before = known.select(F.col("key").alias("shorter"), F.col("log_p").alias("before"))
    share = (F.col("count") + F.col("left") * F.exp("before")) / (F.col("total") + SMOOTHING)
    rest = F.log(F.col("left") / (F.col("total") + SMOOTHING))
    told = found.join(before, "shorter").join(contexts, "context")
    told = told.select("key", "context", "count", "before", F.log(share).alias("after"), "total", "left", rest.alias("rest"))
    told = stored_told = stored(told, "sequences")
    gain = F.sum(F.col("count") * (F.col("after") - F.col("before"))) + F.max((F.col("left") - SMOOTHING) * F.col("rest"))
    states = told.groupBy("context").agg(gain.alias("gain"), F.max("total").alias("total"), F.max("rest").alias("rest"))
    states = stored(states.where(F.col("gain") >= GAIN).select("context", "total", "rest"), "states")
    told = told.join(states.select("context", F.lit(True).alias("kept")), "context", "left")
    log_p = F.when(F.col("kept"), F.col("after")).otherwise(F.col("before"))
    weights = told.where("kept").select("key", "count", (F.col("after") - F.col("before") - F.col("rest")).alias("weight"))
    weights = weights.union(states.select("context", "total", "rest"))
    return told.select("key", "count", log_p.alias("log_p")), weights, [stored_told, states]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def text_keys(words_by_id: np.ndarray, ids: pa.Scalar, rare: pa.Scalar) -> np.ndarray:
    """Keys of a text's words; those without an id are in ``rare``."""
    at = np.frombuffer(ids.as_py(), "<u4")
    keys = words_by_id[at]
    keys[at == 0] = rare.values.to_numpy().view(np.uint64)
    return keys


class Vocabulary(NamedTuple):
    """Frequent words by id from 1, with their counts and keys by id.  ``counts[0]`` is 0."""

    ids: dict[bytes, int]
    counts: np.ndarray
    keys: np.ndarray


def frequent_words(vocabulary: DataFrame, tokens: int) -> Vocabulary:
    often = F.col("count") >= F.lit(max(1.0, tokens * FREQUENT_SHARE))
    rows = vocabulary.where(often | (F.col("word") == F.lit(END))).select("word", "count").toArrow()
    found = sorted(zip(rows["word"].to_pylist(), rows["count"].to_pylist(), strict=True), key=lambda r: (-r[1], r[0]))
    counts = np.array([0, *(n for _, n in found)], np.int64)
    keys = np.array([0, *(word_key(word) for word, _ in found)], np.int64).view(np.uint64)
    return Vocabulary({word: i for i, (word, _) in enumerate(found, 1)}, counts, keys)


def numbered_texts(docs: DataFrame, learned_from: Column, frequent: Vocabulary) -> DataFrame:
    """Texts as ids of frequent words, with sums over these and keys of all others."""
    names = ["row", "doc_id", "learned", "n_tokens", "n_known", "log_counts", "ids", "rare"]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for part in parts:
            rows = []
            for doc_id, text, learned in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist(), strict=True):
                found = [*words(text.as_py()), END]
                at = np.array([frequent.ids.get(word, 0) for word in found])
                seen = frequent.counts[at]
                ids = at.astype("<u4").tobytes()
                rare = [word_key(found[i]) for i in np.flatnonzero(at == 0)]
                rows.append((number, doc_id, learned, len(found), int((seen > 0).sum()), np.log10(seen + 1).sum(), ids, rare))
                number += 1
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = (
        "row bigint, doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, log_counts double, "
        "ids binary, rare array<bigint>"
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), F.coalesce(learned_from, F.lit(False))
    )
    return texts.mapInArrow(batches, schema)


def learn(texts: DataFrame, frequent: Vocabulary, known: DataFrame, tokens: int) -> DataFrame:
    """Weights (``key``, ``count``, ``weight``) of the tree, grown by one word of context after the other.

    ``known`` has ``key``, ``count`` and ``log_p`` of single words, ``tokens`` is how often they occur in all.
    """
    known = stored(known, "known-sequences")
    weights = []
    for length in range(2, DEPTH + 2):
        often = slots(known.where(F.col("count") >= LEAST_COUNT))
        ranges = 1 + tokens // SYMBOLS_AT_ONCE
        found = stored(count_sequences(texts, frequent.keys, often, length, ranges), "counted-sequences", ROWS_AT_ONCE)
        longer, added, read = add_contexts(known, found)
        discard(known, found)
        weights.append(stored(added, "context-weights"))
        if length <= DEPTH:
            known = stored(longer, "known-sequences")
        discard(*read)
    every = reduce(DataFrame.union, weights).groupBy("key")
    every = stored(every.agg(F.max("count").alias("count"), F.sum("weight").alias("weight")), "weights")
    discard(*weights)
    return every


def least_count_sent(weights: DataFrame) -> int:
    """The smallest count that at most ``MOST_SENT`` rows of ``weights`` reach."""
    level = F.floor(F.log2("count") * 8).alias("level")
    levels = weights.groupBy(level).agg(F.count("*").alias("n"), F.min("count").alias("least")).orderBy(F.desc("level"))
    sent, least = 0, 1 << 62
    for row in levels.collect():
        sent += row.n
        if sent > MOST_SENT:
            break
        least = row.least
    return least


def context_gains(texts: DataFrame, frequent: Vocabulary, weights: DataFrame) -> DataFrame:
    """``row`` and ``gain``, parts of the log10 of how much likelier contexts make each text."""
    often = F.col("count") >= least_count_sent(weights)
    heavy = weights.where(often).select("key", "weight").toArrow()
    keys, values = heavy["key"].to_numpy().view(np.uint64), heavy["weight"].to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    light = weights.where(~often).select("key", "weight")
    weighted = slots(weights)
    words_by_id = frequent.keys

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys of all sequences take many times the room of their texts.
        for part in (p.slice(start, TEXTS_AT_ONCE) for p in parts for start in range(0, p.num_rows, TEXTS_AT_ONCE)):
            texts = [text_keys(words_by_id, i, r) for i, r in zip(part.column(1), part.column(2), strict=True)]
            sizes = [len(text) for text in texts]
            text = np.repeat(np.arange(len(texts)), sizes)
            places = np.concatenate([np.arange(n) for n in sizes])
            gains, joined = np.zeros(len(texts)), []
            for found, inside in sequences(np.concatenate(texts), places, DEPTH + 1):
                at = np.flatnonzero(inside & weighted.may_have(found))
                place, here = _find(keys, found[at])
                gains += np.bincount(text[at[here]], values[place[here]], len(texts))
                joined.append((text[at[~here]], found[at[~here]]))
            row = part.column(0).to_numpy()
            rows = np.concatenate([row, *(row[t] for t, _ in joined)])
            lookup = np.concatenate([row.view(np.uint64), *(k for _, k in joined)]).view(np.int64)
            sums = np.concatenate([gains, np.zeros(len(rows) - len(row))])
            columns = [pa.array(rows), pa.array(lookup), pa.array(sums, mask=np.arange(len(rows)) >= len(row))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "key", "gain"])

    # Rows with a text's sum need no weight; their own number as key spreads them over the join.
    found = texts.select("row", "ids", "rare").mapInArrow(batches, "row bigint, key bigint, gain double")
    gained = found.join(light, "key", "left").select("row", F.coalesce("gain", "weight").alias("gain"))
    return gained.where("gain is not null").select("row", (F.col("gain") / float(np.log(10))).alias("gain"))


def score_texts(docs: DataFrame, learned_from: Column) -> DataFrame:
    """Log10 probability of every text, with and without context.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen
    in the rows that ``learned_from`` selects), ``train_tokens`` (tokens there),
    ``base_score`` (each token by its own count plus one) and ``score`` (the suffix
    tree).  NULL and blank texts consist of their end alone.  With nothing to
    learn from, every token is unknown.  Repeated rows are scored each.
    """
    vocabulary = stored(count_words(docs, learned_from), "words", ROWS_AT_ONCE)
    totals = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1)))
    tokens, symbols = totals.first()
    frequent = frequent_words(vocabulary, tokens)
    texts = stored(numbered_texts(docs, learned_from, frequent), "numbered-texts", ROWS_AT_ONCE)

    def keyed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = pa.array([word_key(w) for w in part.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, part.column(1)], names=["key", "count"])

    known = vocabulary.where("count > 0").select("word", "count").mapInArrow(keyed, "key bigint, count bigint")
    rest = (
        texts.select("row", F.explode("rare").alias("key"))
        .join(known, "key")
        .groupBy("row")
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("counts"), F.lit(0.0).alias("gain"))
    )
    log_p = F.log((F.col("count") + 1) / F.lit(float(tokens + symbols + 1)))
    weights = learn(texts, frequent, known.select("key", "count", log_p.alias("log_p")), tokens)
    gains = context_gains(texts, frequent, weights).select(
        "row", F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("counts"), "gain"
    )
    sums = rest.union(gains).groupBy(F.col("row").alias("_row")).agg(
        F.sum("known").alias("known"), F.sum("counts").alias("counts"), F.sum("gain").alias("gain")
    )
    sums = stored(sums, "text-sums", ROWS_AT_ONCE)
    discard(vocabulary, weights)
    unit = F.lit(float(np.log10(tokens + symbols + 1)))
    base = F.col("log_counts") + F.col("counts") - F.col("n_tokens") * unit
    return texts.join(sums, F.col("row") == F.col("_row")).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("known")).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )
