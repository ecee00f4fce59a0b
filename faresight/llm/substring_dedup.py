"""Removal of repeated word sequences with compressed full-text indexes.

Passages that may repeat are brought together by content (see ``passages``).
Each block of them is indexed by its Burrows-Wheeler transform in a wavelet
matrix. Streaming the passages through backward search gives, for every
position, how long a match reaches and the interval of suffixes that share it;
intervals at the threshold length tell the first document holding the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import BYTE_CODES, id_and_text, span_hashes, word_spans
from faresight.llm.passages import merged, repeated_ranges
from faresight.sources.tables import read_table

SPAN_WORDS = 13
GRAM_WORDS = 5


class WaveletMatrix:
    """Rank queries over a sequence of numbers, one bit vector with running counts per bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.zeros, self.ones = bits, [], []
        for level in reversed(range(bits)):
            bit = (values >> level & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(bit)].astype(np.int32))
            self.zeros.append(int(len(bit) - bit.sum()))
            values = np.concatenate([values[~bit], values[bit]])

    def bounds(self, symbols: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """Where each prefix end lands among equal symbols after the last level."""
        ends = list(ends)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = (symbols >> level & 1).astype(bool)
            ends = [np.where(one, zeros + ones[e], e - ones[e]) for e in ends]
        return ends


class FullTextIndex:
    """An FM-index over numbered words; 0 marks the end of a passage."""

    def __init__(self, words: np.ndarray, depth: int):
        self.order = self._suffixes(words, depth)
        self.bits = max(1, int(words.max()).bit_length()) if len(words) else 1
        self.tree = WaveletMatrix(words[self.order - 1], self.bits)
        self.starts = np.r_[0, np.cumsum(np.bincount(words))]
        symbols = np.arange(len(self.starts) - 1)
        self.base = self.tree.bounds(symbols, np.zeros(len(symbols), np.int64))[0]

    @staticmethod
    def _suffixes(words: np.ndarray, depth: int) -> np.ndarray:
        """Suffix order by ``depth`` words at least, doubling the sorted length each round."""
        rank, reach = words.astype(np.int64), 1
        while True:
            key = rank * (len(words) + 2) + np.r_[rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)][: len(rank)]
            if reach >= depth:
                return np.argsort(rank, kind="stable")
            rank = np.unique(key, return_inverse=True)[1]
            reach *= 2

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals after putting one word before each pattern."""
        low, high = self.tree.bounds(symbols, low, high)
        shift = self.starts[symbols] - self.base[symbols]
        return low + shift, high + shift


def earlier_sequences(span: int):
    """An index for ``passages``: windows of ``span`` words that also start in a document with a smaller id."""

    def find(docs: np.ndarray, firsts: np.ndarray, bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(bodies), np.uint8)
        ends = np.r_[0, np.cumsum([len(b) for b in bodies])]
        starts, stops, limits = word_spans(raw, ends)
        numbers = np.unique(span_hashes(BYTE_CODES[raw], starts, stops), return_inverse=True)[1] + 1
        text = np.repeat(np.arange(len(bodies)), np.diff(limits))
        words = np.zeros(len(numbers) + len(bodies), np.int64)
        words[np.arange(len(numbers)) + text] = numbers
        owner = np.repeat(np.arange(len(bodies)), np.diff(limits) + 1)
        limits = limits + np.arange(len(limits))
        index = FullTextIndex(words, span)
        place = np.flatnonzero(np.arange(len(words)) + span < limits[1:][owner])
        low, high = np.zeros(len(place), np.int64), np.full(len(place), len(words), np.int64)
        for back in reversed(range(span)):
            low, high = index.extend(words[place + back], low, high)
        shared, back = np.unique(low, return_inverse=True)
        last = np.zeros(len(shared), np.int64)
        last[back] = high
        edges = np.column_stack([shared, last]).ravel()
        rank = np.r_[docs[owner[index.order]], np.iinfo(np.int64).max]
        earliest = np.minimum.reduceat(rank, edges)[::2][back] if len(edges) else place
        later = place[earliest < docs[owner[place]]]
        return owner[later], later - limits[owner[later]]

    return find


def _word_units(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops, limits = word_spans(raw, ends)
    return span_hashes(BYTE_CODES[raw], starts, stops), limits


def _word_body(text: bytes):
    words = text.split()
    return lambda first, last: b" ".join(words[first:last])


def remove_repeated_sequences(docs: DataFrame, span: int = SPAN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by a ``span``-word window that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are. Returns
    doc_id, n_words, n_removed and ``kept``, the remaining words joined by one
    space. A null text has no words; shorter texts stay whole. Rows with a null
    id, and rows sharing an id, never remove each other. Other columns are
    ignored.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
                words = text.as_py().encode().split()
                edges = [0, *(x for cut in merged(ranges) for x in cut), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:2]), pa.array(columns[2], pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_ranges(id_and_text(docs, id_col, text_col), _word_units, _word_body, earlier_sequences(span),
                            span, GRAM_WORDS, within=False)
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary")


def deduplicate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated 13-word windows of the whole ``documents`` table, what is kept as a digest."""
    return remove_repeated_sequences(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
