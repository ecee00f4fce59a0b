"""Benchmark decontamination by winnowed fingerprints.

Benchmark items and documents are cut into words. Of every window of
consecutive k-gram hashes the smallest is kept; two texts that share a span of
``span_words`` words therefore share a kept hash inside it. Documents are
matched with the benchmark's fingerprints, and each match is extended word by
word in both directions, so a shared span is found whole and verified exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import (
    BYTE_CODES, LOWER, byte_table, id_and_text, run_hashes, span_hashes, text_bytes, text_slices, window_minima,
    word_spans,
)
from faresight.sources.tables import read_table

SPAN_WORDS = 13
GRAM_WORDS = 7
BLOCK_BYTES = 4 << 20

# Digits, lower-case letters and every non-ASCII character form words.
IN_WORD = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash (the first of equals) of every ``window`` consecutive ones."""
    best = window_minima(hashes, window)
    return best[np.r_[True, best[1:] != best[:-1]]] if len(best) else best


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items, with their words for verification.

    An item with fewer than ``span_words`` words, but at least one, is a
    single window: it is fingerprinted by the hash of all its words.
    """

    def __init__(self, items: list[list[bytes]], word_hashes: list[np.ndarray], span_words: int = SPAN_WORDS):
        self.items, self.span = items, span_words
        self.gram = min(GRAM_WORDS, span_words)
        posts: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, hashes in enumerate(word_hashes):
            n = len(hashes)
            if 0 < n < span_words:
                posts[n][int(run_hashes(hashes, n)[0])].append((item, 0))
            elif n:
                grams = run_hashes(hashes, self.gram)
                for at in winnow(grams, span_words - self.gram + 1):
                    posts[0][int(grams[at])].append((item, int(at)))
        self.posts = {n: dict(by) for n, by in posts.items()}
        self.keys = {n: np.sort(np.fromiter(by, np.uint64, len(by))) for n, by in posts.items()}

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document word, item, item word, words that must match) of every equal fingerprint.

        ``hashes`` has the words of several documents in a row. Fingerprints that
        reach across two documents do no harm: :meth:`hits` stays inside each.
        """
        for n, keys in self.keys.items():
            grams = run_hashes(hashes, n or self.gram)
            kept = np.arange(len(grams)) if n else winnow(grams, self.span - self.gram + 1)
            found = grams[kept]
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            for place, value in zip(kept[keys[at] == found].tolist(), found[keys[at] == found].tolist()):
                for item, word in self.posts[n][value]:
                    yield place, item, word, n or self.span

    def hits(self, hashes: np.ndarray, limits: np.ndarray, word) -> dict[int, tuple[list[tuple[int, int]], set[int]]]:
        """For each document with a match: the matched word ranges and the items found.

        ``word(i)`` returns the bytes of word ``i`` of the batch.
        """
        out: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
        reached: dict[tuple[int, int], int] = {}
        for place, item, at, least in self.candidates(hashes):
            words, diagonal = self.items[item], (item, place - at)
            if reached.get(diagonal, -1) > place:
                continue
            doc = int(np.searchsorted(limits, place, "right")) - 1
            low, high = int(limits[doc]), int(limits[doc + 1])
            first, i = place, at
            while i > 0 and first > low and word(first - 1) == words[i - 1]:
                first, i = first - 1, i - 1
            last, i = place, at
            while i < len(words) and last < high and word(last) == words[i]:
                last, i = last + 1, i + 1
            reached[diagonal] = max(last, place + 1)
            if last - first >= least:
                spans, items = out.setdefault(doc, ([], set()))
                spans.append((first - low, last - low))
                items.add(item)
        return out


def _words(batch: pa.RecordBatch):
    """Lower-cased bytes, word starts and ends, where each text's words start, and word hashes."""
    raw, ends = text_bytes(batch["text"])
    raw = LOWER[raw]
    starts, stops, limits = word_spans(raw, ends, IN_WORD)
    return raw, starts, stops, limits, span_hashes(BYTE_CODES[raw], starts, stops)


def _index(texts: list[str], span_words: int) -> BenchmarkIndex:
    raw, starts, stops, limits, hashes = _words(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]))
    data = raw.tobytes()
    words = [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
    cuts = list(zip(limits[:-1], limits[1:]))
    return BenchmarkIndex([words[a:b] for a, b in cuts], [hashes[a:b] for a, b in cuts], span_words)


def _covered(spans: list[tuple[int, int]]) -> int:
    total, reach = 0, 0
    for first, last in sorted(spans):
        total += max(0, last - max(first, reach))
        reach = max(reach, last)
    return total


def benchmark_blocks(items: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the benchmark in blocks of bounded size, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


HITS = "doc_id long, row long, n_words long, spans array<struct<first:int,last:int>>, items array<string>"
OVERLAPS = "doc_id long, n_words long, n_hit long, n_items long, items array<string>, contaminated boolean"


def _matcher(spark: SparkSession, block: tuple[list[str], list[str]], span_words: int):
    """A task that finds word count, matched word ranges and items of every document against one block."""
    shared = spark.sparkContext.broadcast(block)

    def run(batches):
        names, items = shared.value
        index = _index(items, span_words)
        for batch in text_slices(batches):
            raw, starts, stops, limits, hashes = _words(batch)
            found = index.hits(hashes, limits, lambda i: raw[starts[i]: stops[i]].tobytes()) if index.keys else {}
            spans = [[{"first": a, "last": b} for a, b in found[d][0]] if d in found else [] for d in range(batch.num_rows)]
            hit = [[names[i] or "" for i in sorted(found[d][1])] if d in found else [] for d in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(np.diff(limits)),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(hit, pa.list_(pa.string()))], ["doc_id", "row", "n_words", "spans", "items"])

    return run


def contamination(docs: DataFrame, items: DataFrame, span_words: int = SPAN_WORDS, min_share: float = 0.05,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Overlap of every document with benchmark items.

    Returns doc_id, n_words, n_hit (words inside a shared window), n_items,
    items (sorted ids) and contaminated (hit words are at least ``min_share``
    of all). A window is ``span_words`` consecutive words of an item, or a
    whole shorter item. Null texts have no words. Items are matched in blocks
    of ``block_bytes``, one pass over the documents each, so a large benchmark
    costs passes and not memory. Extra columns are ignored; an empty benchmark
    leaves every document clean.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    blocks = benchmark_blocks(items, item_col, item_text_col, block_bytes)
    tasks = [_matcher(docs.sparkSession, block, span_words) for i, block in enumerate(blocks) if block[0] or not i]

    def count(batches):
        for batch in batches:
            hit = [_covered([(s["first"], s["last"]) for s in spans or []]) for spans in batch["spans"].to_pylist()]
            names = [sorted(set(i or [])) for i in batch["items"].to_pylist()]
            words = batch["n_words"].to_numpy()
            n_hit = np.array(hit, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(n_hit), pa.array([len(n) for n in names], pa.int64()),
                 pa.array(names, pa.list_(pa.string())), pa.array((n_hit > 0) & (n_hit >= min_share * words - 1e-9))],
                ["doc_id", "n_words", "n_hit", "n_items", "items", "contaminated"])

    if len(tasks) == 1:
        return rows.mapInArrow(lambda batches: count(tasks[0](batches)), OVERLAPS)
    found = reduce(DataFrame.union, [rows.mapInArrow(task, HITS) for task in tasks]).groupBy("doc_id", "row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.flatten(F.collect_list("items")).alias("items"))
    return found.mapInArrow(count, OVERLAPS)


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the whole ``documents`` table with ``benchmark``, items as a digest of their sorted ids."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
