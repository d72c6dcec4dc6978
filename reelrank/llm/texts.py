"""Helpers for operators whose row work runs in Arrow batches.

Texts reach the tasks as Arrow arrays and are read as UTF-8 bytes or as code
points.  Work on code points goes through blocks of bounded size, so memory
does not depend on how long the documents of a batch are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import ensure_checkpoint_dir

#: Code points that one block of array work holds (a longer text is a block of its own).
BLOCK_CHARS = 1 << 17


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes; null gives no bytes."""
    return (value.as_py() or b"" for value in texts.cast(pa.binary()))


def blocks(texts: pa.Array, gap: int = 1, block_chars: int = BLOCK_CHARS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as one array of code points and the offsets of the texts in it.

    ``gap`` newlines follow every text, so that no span of non-blank characters
    reaches over two texts; ``offsets[i]`` is where text ``i`` begins and
    ``offsets[-1]`` the length of the array.
    """
    held: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        if held and size + len(text) > block_chars:
            yield _joined(held, gap)
            held, size = [], 0
        held.append(text)
        size += len(text) + gap
    if held:
        yield _joined(held, gap)


def _joined(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    end = "\n" * gap
    points = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + gap for t in texts], out=offsets[1:])
    return points, offsets


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space (blank and U+0009 to U+000D)."""
    inside = (points != 32) & ((points < 9) | (points > 13))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values ^= values >> np.uint64(31)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


@lru_cache(maxsize=1)
def _point_values() -> np.ndarray:
    return mix(np.arange(0x110000, dtype=np.uint64) + np.uint64(_ODD))


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points, equal for equal spans wherever they stand.

    A polynomial in an odd base modulo 2**64 over mixed code points: prefix sums
    give every span in one subtraction, and the inverse base takes out its place.
    """
    size = 1 << int(len(points)).bit_length()
    with np.errstate(over="ignore"):
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum(_point_values()[points] * _powers(_ODD, size)[:len(points)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _powers(pow(_ODD, -1, 1 << 64), size)[starts])


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values (``len(values) - length + 1`` of them)."""
    n = max(0, len(values) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            total = total * np.uint64(_ODD) + values[i:i + n].astype(np.uint64) + np.uint64(1)
        return mix(total)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it where ``docs`` has such a column (Spark ignores case)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder, which every executor reaches."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Later steps start from the written rows, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
