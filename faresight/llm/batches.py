"""Vectorised text work on Arrow batches: words, word hashes and bounded slices.

A slice holds a limited number of text bytes, so the working arrays of a task
stay small whatever the batch size; a single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.runtime import work_dir

SLICE_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = (9, 10, 11, 12, 13, 32)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting lineage.

    A lost executor then costs a re-read, not a recomputation. The files stay
    below the session's checkpoint folder, since the result reads them lazily.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text (null as empty), whatever else the table holds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` text bytes, or one longer text."""
    for batch in batches:
        ends = text_bytes(batch[column])[1]
        start, rows = 0, batch.num_rows
        while start < rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def byte_table(in_word) -> np.ndarray:
    """A lookup of the 256 byte values by the rule ``in_word``."""
    return np.array([bool(in_word(b)) for b in range(256)])


SPACED = byte_table(lambda b: b not in WHITE_SPACE)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_spans(raw: np.ndarray, ends: np.ndarray, in_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words start in that list."""
    mark = np.zeros(len(raw) + 2, bool)
    mark[1:-1] = in_word[raw]
    first = mark[1:-1] & ~mark[:-2]
    last = mark[1:-1] & ~mark[2:]
    inner = ends[(ends > 0) & (ends < len(raw))]
    first[inner] = mark[1:-1][inner]
    last[inner - 1] = mark[1:-1][inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every span, from one running sum."""
    size = max(SLICE_BYTES, 1 << int(len(codes)).bit_length()) + 1
    up, down = _powers(size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive word hashes (empty when there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(count)
    return span_hashes(hashes, at, at + n)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the position of the smallest (the first of equals)."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    best, reach = np.arange(len(hashes)), 1
    while reach < window:
        step = min(reach, window - reach)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return best


def held_out(modulus: int, remainder: int, id_col: str = "doc_id"):
    """Whether crc32 of the id as text leaves ``remainder``: the fixed held-out fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(False))
