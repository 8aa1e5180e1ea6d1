"""SimHash fingerprints of 64 bits."""

import numpy as np

BITS = 64
CHUNK = 1 << 16


def fingerprint(hashes: np.ndarray) -> int:
    """The number whose bit i is 1 when bit i is set in over half of ``hashes``; 0 for none."""
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = np.ascontiguousarray(hashes[start : start + CHUNK], dtype="<u8")
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def as_long(value: int) -> int:
    """The signed 64-bit integer with the same bits, Spark's ``bigint``."""
    return value - (1 << BITS) if value >> (BITS - 1) else value
