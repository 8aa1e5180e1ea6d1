"""Token ids packed into rows of fixed length, as binary columns.

Documents are packed best-fit-decreasing: the longest piece first, each into
the open row with the least room that still holds it.  A segment tree over the
possible amounts of room finds that row in a few steps.  A document longer than
a row is split into pieces; every piece keeps the position of its first token in
the document, so documents can be put together again without loss.

A task packs its documents in runs of bounded size.  Nothing is shuffled, and
only the last few rows of a run keep room that later documents might have used.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's authors split text before merging: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_AT_ONCE = 1 << 21
WORDS_REMEMBERED = 500_000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SCHEMA = "ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<bigint>, offsets array<bigint>"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def id_type(most: int) -> str:
    """The smallest little-endian unsigned type that holds ``most``."""
    return "<u2" if most < 1 << 16 else "<u4"


class WordIds(dict):
    """Token ids of a word after a space, as bytes, remembered for the next time it occurs.

    The vocabulary never merges a space with what stands before it, so a text is
    the concatenation of its parts cut before single spaces.  Only a space with
    white space on both sides can be inside a token; such texts are encoded whole.
    """

    def __init__(self, coder: tiktoken.Encoding):
        super().__init__()
        self.coder, self.kind = coder, id_type(coder.n_vocab)
        self.odd_space = re.compile(r"\s \s")

    def encode(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids, then the id that ends a text."""
        end = np.array([self.coder.n_vocab], self.kind).tobytes()
        if self.odd_space.search(text):
            return np.frombuffer(self.encode(text) + end, self.kind)
        first, *rest = text.split(" ")
        return np.frombuffer(b"".join([self.encode(first), *map(self.__getitem__, rest), end]), self.kind)


class Room:
    """Open rows by the room they have left, with the least sufficient room found in a segment tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, row) of the fullest open row that has ``need`` left, removed from the tree."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; no length may exceed ``row_length``."""
    room, rows = Room(row_length), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        left, row = room.take(lengths[piece]) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > lengths[piece]:
            room.put(left - lengths[piece], row)
    return rows


def packed_rows(docs: list[tuple[int, np.ndarray]], row_length: int, padding: int) -> pa.RecordBatch:
    """The documents' ids as rows of the packed table."""
    pieces = [(d, at, ids[at : at + row_length]) for d, ids in docs for at in range(0, len(ids), row_length)]
    columns: list[list] = [[], [], [], [], []]
    for row in best_fit_decreasing([len(p[2]) for p in pieces], row_length):
        parts = [pieces[i] for i in row]
        ends = np.cumsum([0, *(len(p[2]) for p in parts)])
        ids = np.full(row_length, padding, id_type(padding))
        ids[: ends[-1]] = np.concatenate([p[2] for p in parts])
        positions = np.arange(row_length)
        for start, end in zip(ends, [*ends[1:], row_length], strict=True):
            positions[start:end] -= start
        places = positions.astype(id_type(row_length - 1)).tobytes()
        doc_ids, offsets, _ = zip(*parts, strict=True)
        for column, value in zip(columns, (ids.tobytes(), ends, places, doc_ids, offsets), strict=True):
            column.append(value)
    kinds = (pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
        names=["ids", "cu_seqlens", "position_ids", "doc_ids", "offsets"],
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None, row_length: int = 2048) -> DataFrame:
    """Token ids of all texts, packed into rows of ``row_length``.

    Columns: ``ids``, the end filled with the id that ends a text; ``cu_seqlens``,
    where each segment starts and the last one ends; ``position_ids``, positions
    that start again at zero in every segment; ``doc_ids`` and ``offsets``, the
    document of each segment and the position of its first token there.  Ids and
    positions are little-endian integers of 16 bits, or of 32 where the vocabulary
    or the row length needs them: ``numpy.frombuffer(ids, "<u2")`` reads a row, and
    the rows below each other are the id matrix.

    Every text ends with one id after its tokens (the first free id of the
    vocabulary), an empty text has only that; NULL texts are left out.  Repeated
    rows are packed as often as they occur.  ``vocabulary`` is a tiktoken rank
    file, readable on every executor, by default one in the folder that the
    environment variable TOKENIZER_DIR names.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        coder = WordIds(encoding(path))
        end = coder.coder.n_vocab
        waiting, tokens = [], 0
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                ids = coder.ids(text.as_py())
                waiting.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield packed_rows(waiting, row_length, end)
                    waiting, tokens = [], 0
        if waiting:
            yield packed_rows(waiting, row_length, end)

    return docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null").mapInArrow(batches, SCHEMA)
