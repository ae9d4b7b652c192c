"""Shared helpers of the corpus operators: session settings, table reads, text buffers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from archivepulse.session import prepare, shared_root

#: Rows that Spark hands to Python at once; texts can be long.
ROWS_PER_BATCH = 1000

#: ASCII white space, the separators of plain words.
SPACES = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z in UTF-8 bytes and leaves every other character alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ready(spark: SparkSession) -> SparkSession:
    """Settings every corpus job needs: UTC, adaptive plans, small Arrow batches, a checkpoint folder."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    shared_root(spark)
    return spark


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True at the byte values inside the given inclusive ranges."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


#: Bytes of a word once A-Z are lower-cased: digits, a-z and every byte of a non-ASCII character.
WORD_BYTES = byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and where each row starts (plus the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most ``most`` bytes, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > begin and total + size > most:
                yield batch.slice(begin, row - begin)
                begin, total = row, 0
            total += size
        if len(sizes) > begin:
            yield batch.slice(begin)


def blocks(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows gathered until their texts hold ``most`` bytes; a longer text has a block of its own."""
    waiting: list[pa.RecordBatch] = []
    total = 0
    for piece in pieces(batches, column, most):
        size = pc.sum(pc.binary_length(piece.column(column))).as_py() or 0
        if waiting and total + size > most:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting, total = [], 0
        waiting.append(piece)
        total += size
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


_CODEC = pa.Codec("zstd", compression_level=9)


def pack(*arrays: np.ndarray) -> bytes:
    """The arrays compressed, one after the other, behind their types and sizes.

    The first bytes of all items come first, then the second ones and so on: small numbers have equal
    upper bytes, which take no room then.
    """
    by_place = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.dtype.itemsize).T for a in arrays]
    packed = [_CODEC.compress(b.tobytes(), asbytes=True) for b in by_place]
    heads = [(ord(a.dtype.char), len(a), len(data)) for a, data in zip(arrays, packed, strict=True)]
    return b"".join([np.array([len(arrays), *sum(heads, ())], np.int64).tobytes(), *packed])


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays given to :func:`pack`."""
    n = int(np.frombuffer(packed, np.int64, 1)[0])
    heads = np.frombuffer(packed, np.int64, 3 * n, 8).reshape(n, 3).tolist()
    found, at = [], 8 * (1 + 3 * n)
    for kind, length, size in heads:
        dtype = np.dtype(chr(kind))
        data = pa.decompress(packed[at : at + size], length * dtype.itemsize, "zstd", asbytes=True)
        by_place = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, length)
        found.append(np.ascontiguousarray(by_place.T).view(dtype).reshape(length))
        at += size
    return found


def words_of(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


#: Longer runs are hashed one by one.
LONG_RUN = 64

#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, strong: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte run [start, end), the same wherever the run stands.

    Built from prefix sums, so the cost follows the bytes and not the number of short runs.
    ``strong`` may be off where runs with equal hashes are compared afterwards.
    """
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    back = _powers(_INVERSE, len(data) + 1)
    found = _mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    # Sums modulo a power of two can be equal for long runs of two letters, so those get a cryptographic hash.
    for k in np.flatnonzero(ends - starts > LONG_RUN).tolist() if strong else ():
        digest = hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found
