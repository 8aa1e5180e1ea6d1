"""Words of a text: runs of anything but ASCII white space, A-Z in lower case.

``bytes.split`` and ``bytes.lower`` touch exactly those ASCII characters, so
working on UTF-8 bytes leaves letters of other alphabets as they are.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def shingle_hashes(tokens: list[bytes], length: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``length`` words joined by spaces, repeats included.

    A shorter text counts as one run of all its words; no words give no hash.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) <= length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens), seed)], np.uint64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(tokens[i:] for i in range(length)), strict=False)
    return np.fromiter((digest(join(run), seed) for run in runs), np.uint64, len(tokens) - length + 1)


def map_texts(
    docs: DataFrame, row: Callable[[int, bytes | None], Iterator[tuple]], schema: str, text: str = "text"
) -> DataFrame:
    """Apply ``row(doc_id, text as UTF-8 bytes)`` to every document in Arrow batches.

    ``row`` yields any number of tuples that match ``schema``.
    """
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (field.split() for field in schema.split(", "))])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = [r for i, t in zip(part.column(0).to_pylist(), part.column(1), strict=True) for r in row(i, t.as_py())]
            if out:
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return docs.select(F.col("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(batches, schema)
