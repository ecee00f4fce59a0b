"""Finding repeated passages in a corpus without comparing documents in pairs.

A text is a row of units, bytes or words. Every window of ``span`` units
belongs to the smallest hash among its short grams, so equal windows always
belong to equal hashes. Neighbouring windows with the same smallest gram form
a segment. Segments are shuffled by that hash as small records. Copies of a
whole segment are settled there: all but the first are repeats. Where different
segments share a hash, one of each kind is fetched and handed to an index,
which finds the windows they have in common. A gram so frequent that its
segments would not fit one index is not indexed: its segments are split into
single windows, which are shuffled by their own hash and settled as copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.batches import MULTIPLIER, materialize, mix, run_hashes, span_hashes, text_bytes, text_slices, window_minima

INDEX_BYTES = 1 << 20
# Units of different segments that one gram may bring into an index.
FREQUENT_UNITS = 1 << 19

# Units of some texts: a hash of every unit, and where each text's units start.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# From document ids, first units and bodies of segments: (segment, window) pairs that also occur earlier.
Index = Callable[[np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray]]


def segments(hashes: np.ndarray, limits: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First unit, number of units, smallest gram hash and text of every segment."""
    count = len(hashes) - span + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    grams = run_hashes(hashes, gram)
    best = window_minima(grams, span - gram + 1)
    text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    whole = text[:count] == text[span - 1:]
    change = np.r_[True, (best[1:] != best[:-1]) | (text[1:count] != text[: count - 1])] | ~whole
    cuts = np.r_[np.flatnonzero(change), count]
    first = cuts[:-1]
    kept = whole[first]
    return first[kept], (np.diff(cuts) + span - 1)[kept], grams[best[first[kept]]], text[first[kept]]


def _repeats(key: np.ndarray, content: np.ndarray, doc: np.ndarray, first: np.ndarray, within: bool):
    """An order by key and content, where each content starts in it, and which rows repeat an earlier one.

    A row at the same place of the same document is not earlier: it is the same text delivered again.
    """
    order = np.lexsort((first, doc, content, key))
    k, c, d, f = key[order], content[order], doc[order], first[order]
    new = np.r_[True, (k[1:] != k[:-1]) | (c[1:] != c[:-1])]
    at = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, new, ~new & ((d > d[at]) | (within & (f > f[at])))


RECORD = "key int, content long, doc_id long, version long, first int, units int, repeated boolean"


def _records(units: Units, span: int, gram: int, within: bool):
    """Segment records of each slice; repeats inside the slice are settled at once and spread over keys.

    ``offset`` is the place of each text's first unit in its document.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, limits = units(*text_bytes(batch["text"]))
            first, size, gram_hash, text = segments(hashes, limits, span, gram)
            if not len(first):
                continue
            content = span_hashes(hashes, first, first + size).view(np.int64)
            key = (gram_hash >> np.uint64(32)).astype(np.uint32).view(np.int32)
            doc = batch["doc_id"].to_numpy()[text]
            first = first - limits[text] + batch["offset"].to_numpy()[text]
            order, _, repeated = _repeats(key, content, doc, first, within)
            key, content, doc, first, size = key[order], content[order], doc[order], first[order], size[order]
            spread = (mix(doc.astype(np.uint64) * np.uint64(MULTIPLIER)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(repeated, spread, key)), pa.array(content), pa.array(doc),
                 pa.array(batch["version"].to_numpy()[text[order]]), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                 pa.array(repeated)], [f.split()[0] for f in RECORD.split(", ")])

    return run


def _settle(within: bool):
    """Repeated segments (null key), and those that share their key with a different one."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, content, doc, version, first, size, done = (table[c].to_numpy() for c in table.column_names)
        names = ["doc_id", "version", "first", "units", "key"]
        if done.any():
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[done]) for x in (doc, version, first, size)), pa.nulls(int(done.sum()), pa.int32())], names)
        if done.all():
            return
        key, content, doc, version, first, size = (x[~done] for x in (key, content, doc, version, first, size))
        order, new, repeated = _repeats(key, content, doc, first, within)
        sorted_key = key[order]
        starts = np.flatnonzero(np.r_[True, sorted_key[1:] != sorted_key[:-1]])
        kinds = np.repeat(np.add.reduceat(new.astype(np.int64), starts), np.diff(np.r_[starts, len(order)]))
        kept = repeated | (kinds > 1)
        rows = order[kept]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x[rows]) for x in (doc, version, first, size)), pa.array(key[rows], mask=repeated[kept])], names)

    return run


def _cut(body_of: Callable[[bytes], Callable[[int, int], bytes]]):
    """The text of each wanted segment."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, docs, versions, firsts, bodies = [], [], [], [], []
            for doc, version, text, parts in zip(
                    batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"], batch["parts"].to_pylist()):
                if parts:
                    cut = body_of(text.as_py().encode())
                    for part in parts:
                        keys.append(part["key"])
                        docs.append(doc)
                        versions.append(version)
                        firsts.append(part["first"])
                        bodies.append(cut(part["first"], part["first"] + part["units"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), pa.array(docs, pa.int64()), pa.array(versions, pa.int64()), pa.array(firsts, pa.int32()),
                 pa.array(bodies, pa.binary())], ["key", "doc_id", "version", "first", "body"])

    return run


def _index_partition(index: Index, span: int):
    """Ranges of units that an index finds earlier elsewhere; keys are indexed in blocks of bounded size."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("key").combine_chunks()
        key, doc, version, first = (table[c].to_numpy() for c in ("key", "doc_id", "version", "first"))
        sizes = np.cumsum(pc.binary_length(table["body"]).to_numpy())
        groups = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]), len(key)]
        at = 0
        while at < len(groups) - 1:
            start = groups[at]
            limit = (sizes[start - 1] if start else 0) + INDEX_BYTES
            at = max(at + 1, int(np.searchsorted(sizes[groups[1:] - 1], limit, "right")))
            part = slice(start, groups[at])
            segment, window = index(doc[part], first[part], table["body"].slice(start, groups[at] - start).to_pylist())
            order = np.lexsort((window, segment))
            segment, window = segment[order], window[order]
            cuts = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (window[1:] != window[:-1] + 1)]) if len(segment) else segment
            ends = np.r_[cuts[1:], len(segment)] - 1 if len(cuts) else cuts
            low = first[part][segment[cuts]] + window[cuts]
            high = first[part][segment[cuts]] + window[ends] + span
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[part][segment[cuts]]), pa.array(version[part][segment[cuts]]), pa.array(low.astype(np.int32)),
                 pa.array(high.astype(np.int32))], ["doc_id", "version", "first", "last"])

    return run


def repeated_ranges(docs: DataFrame, units: Units, body_of, index: Index, span: int, gram: int, within: bool) -> DataFrame:
    """Each document (doc_id, text) with ``ranges``, the unit ranges covered by windows that also occur earlier.

    ``within`` says whether an earlier place in the same document counts.
    Ranges of a document may overlap. Rows with a null id take no part and get
    null ranges. Rows sharing an id but not the text have ranges of their own;
    a row delivered again gets the same ranges as the first.
    """
    docs = docs.withColumn("version", F.xxhash64("text"))

    def settle(texts: DataFrame, gram: int) -> DataFrame:
        records = texts.mapInArrow(_records(units, span, gram, within), RECORD)
        return records.repartition("key").mapInArrow(_settle(within), "doc_id long, version long, first int, units int, key int")

    def bodies(parts: DataFrame) -> DataFrame:
        wanted = parts.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "units", "key")).alias("parts"))
        return docs.join(wanted, ["doc_id", "version"], "left").select("doc_id", "version", "text", "parts").mapInArrow(
            _cut(body_of), "key int, doc_id long, version long, first int, body binary")

    whole = docs.where("doc_id is not null").select("doc_id", "version", "text", F.lit(0).alias("offset"))
    settled = materialize(settle(whole, gram), "segments")
    different = settled.where("key is not null")
    frequent = materialize(different.groupBy("key").agg(F.sum("units").alias("size")).where(
        F.col("size") > FREQUENT_UNITS).select("key"), "frequent-grams")
    if not frequent.isEmpty():
        pieces = bodies(different.join(frequent, "key", "left_semi")).select(
            "doc_id", "version", F.col("body").alias("text"), F.col("first").alias("offset"))
        settled = settled.union(settle(pieces, span).where("key is null"))
        different = different.join(frequent, "key", "left_anti")
    shared = bodies(different).repartition("key").mapInArrow(_index_partition(index, span), "doc_id long, version long, first int, last int")
    copied = settled.where("key is null").select("doc_id", "version", "first", (F.col("first") + F.col("units")).alias("last"))
    ranges = copied.union(shared).groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    return docs.join(ranges, ["doc_id", "version"], "left").select("doc_id", "text", "ranges")


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching ranges, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out
