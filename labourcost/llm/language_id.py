"""Language identification by cross-parsing.

A text is cut into phrases, each the longest match with the rest of the text
that occurs in a sample of a language.  The sample's suffix automaton finds the
matches in one pass.  The language that needs the fewest phrases, each costing
as many bits as it takes to point into the sample, is the text's.  A symbol that
the sample lacks must be spelled out and costs its full bits in addition, so a
language of which little text is known does not win by its cheap phrases.

The samples are small and travel with the task; each worker builds the automata
once.  Texts are parsed side by side: they are cut into segments of equal
length, and one array operation moves every segment by one symbol.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 512
SYMBOLS_AT_ONCE = 1 << 22
BREAK, PAD = 0, 1
SYMBOL_BITS = 8


@cache
def symbol_codes() -> np.ndarray:
    """Codes of UTF-8 bytes: letters a-z and bytes of other alphabets have their own, all else is a break."""
    codes = np.zeros(256, np.int64)
    own = [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
    codes[own] = np.arange(2, len(own) + 2)
    return codes


def symbols(text: str) -> np.ndarray:
    """The codes of a text in lower case, runs of breaks reduced to one."""
    codes = symbol_codes()[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != BREAK) | (codes[:-1] != BREAK)
    return codes[keep]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = follow[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = copy
                    state = link[state]
        last = new
    return follow


class Sample:
    """A language's automaton as a table that also says where phrases end."""

    def __init__(self, text: bytes):
        coded = symbols(text.decode())
        used = np.unique(coded)
        self.codes = np.full(symbol_codes().max() + 1, len(used) + 1)
        self.codes[used], self.codes[PAD] = np.arange(len(used)), len(used)
        self.unknown = self.codes > len(used)
        self.width = len(used) + 2
        follow = suffix_automaton(self.codes[coded].tolist())
        # The last state stands before a phrase; an unknown symbol is a phrase of its own and leads back to it.
        self.outside = len(follow) * self.width * 2
        begin = np.full(self.width, self.outside + 1)
        for symbol, target in follow[0].items():
            begin[symbol] = target * self.width * 2 + 1
        table = np.tile(begin, (len(follow) + 1, 1))
        for state, targets in enumerate(follow):
            for symbol, target in targets.items():
                table[state, symbol] = target * self.width * 2
        table[:, len(used)] = self.outside
        self.table = table.ravel().astype(np.int32)
        self.bits = np.log2(len(coded) + 2)

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``segments``."""
        state = np.full(segments.shape[1], self.outside, np.int32)
        count = np.zeros(segments.shape[1], np.int64)
        for row in self.codes.astype(np.int32)[segments]:
            state = self.table[(state >> 1) + row]
            count += state & 1
        return count


@cache
def _samples(texts: tuple[bytes, ...]) -> list[Sample]:
    return [Sample(text) for text in texts]


def parse_costs(texts: list[np.ndarray], samples: list[Sample]) -> np.ndarray:
    """Bits per symbol that each text (row) costs in each language (column)."""
    pieces = [-(-len(t) // SEGMENT) for t in texts]
    flat = np.full(sum(pieces) * SEGMENT, PAD)
    at = 0
    for text, n in zip(texts, pieces, strict=True):
        flat[at : at + len(text)] = text
        at += n * SEGMENT
    segments = np.ascontiguousarray(flat.reshape(-1, SEGMENT).T)
    owner = np.repeat(np.arange(len(texts)), pieces)
    sizes = np.array([len(t) for t in texts])
    kinds = len(symbol_codes())
    held = np.bincount(np.repeat(np.arange(len(texts)) * kinds, sizes) + np.concatenate(texts), minlength=len(texts) * kinds)
    held = held.reshape(len(texts), kinds)
    costs = [
        s.bits * np.bincount(owner, s.phrases(segments), len(texts)) + SYMBOL_BITS * held[:, : len(s.unknown)] @ s.unknown
        for s in samples
    ]
    return np.stack(costs, axis=1) / sizes[:, None]


def language_samples(docs: DataFrame, sample_texts: int, excerpt: int) -> dict[str, bytes]:
    """For each language of ``docs`` (``doc_id``, ``text``, ``lang``), ``excerpt`` characters of each of ``sample_texts`` texts.

    The texts are different ones, those that hash lowest, and each excerpt begins at a
    place that follows from the text's hash, so every run takes the same ones.
    """
    known = docs.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    ids = known.groupBy("lang", "hash").agg(F.min("doc_id").alias("doc_id"))
    ids = ids.select("doc_id", F.row_number().over(order).alias("n")).where(F.col("n") <= sample_texts)
    chosen = [r.doc_id for r in ids.collect()]
    places = F.greatest(F.length("text") - excerpt, F.lit(0)) + 1
    piece = F.substring("text", F.pmod(F.col("hash"), places).cast("int") + 1, F.lit(excerpt))
    rows = known.where(F.col("doc_id").isin(chosen)).select("doc_id", "lang", piece.alias("t"))
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.collect()):
        texts.setdefault(row.lang, []).append(row.t)
    return {lang: "\n".join(parts).encode() for lang, parts in sorted(texts.items())}


def predict_language(
    docs: DataFrame, learned_from: Column, sample_texts: int = 40, excerpt: int = 500
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text.

    ``learned_from`` selects the rows whose ``lang`` may be learned; of each
    language, ``excerpt`` characters from somewhere in each of ``sample_texts`` texts are.  The score
    is the share of the second-best language's cost that the best one saves,
    0 to 1.  NULL texts and texts without a letter are ``und`` with score 0, as
    is everything if no language is known.  Of equally good languages the first
    by name wins.  Repeated rows are judged alike.
    """
    known = language_samples(docs.where(learned_from), sample_texts, excerpt)
    names, texts = list(known), tuple(known.values())

    def judged(ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        costs = parse_costs(parts, _samples(texts))
        order = np.sort(costs, axis=1)
        best = np.argmin(costs, axis=1)
        score = 1 - order[:, 0] / order[:, 1] if len(names) > 1 else np.ones(len(ids))
        return _rows(ids, [names[k] for k in best], score)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, waiting, size, unknown = [], [], 0, []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                text = text.as_py()
                if not names or not text or not any(map(str.isalpha, text)):
                    unknown.append(doc_id)
                    continue
                ids.append(doc_id)
                waiting.append(symbols(text))
                size += len(waiting[-1])
                if size >= SYMBOLS_AT_ONCE:
                    yield judged(ids, waiting)
                    ids, waiting, size = [], [], 0
            if ids:
                yield judged(ids, waiting)
            yield _rows(unknown, ["und"] * len(unknown), np.zeros(len(unknown)))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        batches, "doc_id bigint, lang_pred string, score double"
    )


def _rows(ids: list, names: list[str], scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
        names=["doc_id", "lang_pred", "score"],
    )
