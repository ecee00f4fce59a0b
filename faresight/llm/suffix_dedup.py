"""Removal of repeated byte strings with suffix arrays built in two stages.

Passages that may repeat are brought together by content (see ``passages``).
Each block of them gets a suffix array: suffixes smaller than their successor
are sorted directly, all others are induced by scanning the buckets of equal
first bytes from small to large. Adjacent suffixes that share ``span`` bytes
mark a repeated string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import BYTE_CODES, id_and_text
from faresight.llm.passages import merged, repeated_ranges
from faresight.sources.tables import read_table

SPAN_BYTES = 100
GRAM_BYTES = 24


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number (zeros after the end)."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i: i + len(text)]
    return out


def _direct_sort(suffixes: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time; only ties are looked at again."""
    last = len(eights) - 1
    suffixes = suffixes[np.argsort(eights[suffixes], kind="stable")]
    value = eights[suffixes]
    group = np.cumsum(np.r_[0, value[1:] != value[:-1]])
    for at in range(8, depth, 8):
        tied = np.flatnonzero(np.r_[group[1:] == group[:-1], False] | np.r_[False, group[1:] == group[:-1]])
        if not len(tied):
            break
        place = suffixes[tied] + at
        value = np.where(place <= last, eights[np.minimum(place, last)], np.uint64(0))
        order = np.lexsort((value, group[tied]))
        suffixes[tied] = suffixes[tied][order]
        value, own = value[order], group[tied]
        split = np.zeros(len(group), np.int64)
        split[tied[1:]] = (own[1:] == own[:-1]) & (value[1:] != value[:-1])
        group = group + np.cumsum(split)
    return suffixes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1))
        at = change[following]
        smaller[: change[-1] + 1] = text[at] < text[at + 1]
    direct = _direct_sort(np.flatnonzero(smaller), _eights(text), depth)
    ends = np.cumsum(np.bincount(text, minlength=256))
    heads = np.r_[0, ends[:-1]]
    order = np.full(n, -1, np.int64)
    first = text[direct]
    sizes = np.bincount(first, minlength=256)
    order[ends[first] - sizes[first] + np.arange(len(direct)) - np.r_[0, np.cumsum(sizes)[:-1]][first]] = direct
    # The last suffix is larger than its (empty) successor and comes first in its bucket.
    order[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        byte = text[before]
        sizes = np.bincount(byte, minlength=256)
        order[heads[byte] + np.arange(len(before)) - np.r_[0, np.cumsum(sizes)[:-1]][byte]] = before
        heads[:] += sizes

    for byte in np.flatnonzero(np.diff(np.r_[0, ends])):
        done = ends[byte - 1] if byte else 0
        while done < heads[byte]:  # suffixes induced into this bucket may induce others in it
            stop = heads[byte]
            induce(order[done:stop])
            done = stop
        induce(order[done: ends[byte]])
    return order


def earlier_strings(span: int):
    """An index for ``passages``: windows of ``span`` bytes that start earlier in another place."""

    def find(docs: np.ndarray, firsts: np.ndarray, bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"".join(bodies), np.uint8)
        sizes = np.array([len(b) for b in bodies])
        starts = np.cumsum(sizes) - sizes
        segment = np.repeat(np.arange(len(bodies)), sizes)
        window = np.arange(len(text)) - starts[segment]
        order = suffix_array(text, span)
        order = order[window[order] <= (sizes - span)[segment[order]]]
        eights = _eights(text)
        same = np.ones(max(len(order) - 1, 0), bool)
        for at in [*range(0, span - 7, 8), span - 8]:
            value = eights[order + at]
            same &= value[1:] == value[:-1]
        groups = np.flatnonzero(np.r_[True, ~same]) if len(order) else order
        doc_rank = np.unique(docs, return_inverse=True)[1].astype(np.int64)
        place = (doc_rank[segment[order]] << 32) + firsts[segment[order]] + window[order]
        earliest = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.r_[groups, len(order)])) if len(order) else place
        later = order[place > earliest]
        return segment[later], window[later]

    return find


def _byte_units(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[raw], ends


def _byte_body(text: bytes):
    return lambda first, last: text[first:last]


def remove_repeated_strings(docs: DataFrame, span: int = SPAN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``span``-byte string that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document and an earlier start.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes. Null counts as empty; texts shorter than
    ``span`` stay whole. Rows with a null id, and rows sharing an id at the
    same start, never remove each other. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
                body, cuts = text.as_py().encode(), merged(ranges)
                edges = [0, *(x for cut in cuts for x in cut), len(body)]
                kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(body), len(body) - len(kept), len(cuts), kept))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_ranges(id_and_text(docs, id_col, text_col), _byte_units, _byte_body, earlier_strings(span),
                            span, GRAM_BYTES, within=True)
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 100-byte strings of the whole ``documents`` table, what is kept as a digest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
