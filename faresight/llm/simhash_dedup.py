"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

Each text gets a 64-bit fingerprint: a bit is set when it is set in over half
the hashes of the text's word shingles. Two fingerprints within ``max_bits``
differing bits agree on some two of five blocks when ``max_bits`` is 3, so
equal block pairs bring all links together without comparing everything.
Inside such a bucket, distances to fixed pivot fingerprints are tabulated
once; by the triangle inequality, a pair whose distances to any pivot differ
by more than ``max_bits`` is discarded, and only survivors are verified.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import MULTIPLIER, id_and_text, materialize, mix
from faresight.llm.components import connected_components
from faresight.sources.tables import read_table

HASH_SEED = 42
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(MULTIPLIER))
WIDE_BUCKET = 4096

# Per byte value, which of its eight bits are set; and the lane of each of the eight bytes of a hash.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text: the bits set in over half of its shingles' XXH64 hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a: b - 1], HASH_SEED) for a, b in zip(starts, ends[n - 1:])], np.uint64)
    lanes = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + LANES).ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (lanes @ BITS).ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every text."""

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int, equal_blocks: int = 2) -> list[int]:
    """Bit masks of every choice of ``equal_blocks`` out of ``max_bits + equal_blocks`` blocks.

    ``max_bits`` changed bits touch at most that many blocks, so two linked
    fingerprints agree completely under one of the masks at least.
    """
    blocks = max_bits + equal_blocks
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(each, equal_blocks)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if (above == parent).all():
            return parent
        parent = above


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of every pair (a, b); the smallest position becomes the root."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)
    return parent


def link_buckets(prints: np.ndarray, keys: np.ndarray, max_bits: int, free: int = (1 << 64) - 1) -> np.ndarray:
    """For each fingerprint, the position of the first one it is linked to inside buckets of equal key.

    ``free`` has the bits in which members of a bucket may differ. Buckets
    over ``WIDE_BUCKET`` members are split again by blocks of those bits,
    which again loses no link.
    """
    order = np.argsort(keys, kind="stable")
    keys, sorted_prints = keys[order], prints[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.repeat(np.diff(cuts), np.diff(cuts))
    parent = np.arange(len(prints))
    table = np.bitwise_count(sorted_prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    narrow = np.flatnonzero((sizes > 1) & ((sizes <= WIDE_BUCKET) | (free == 0)))
    last = np.repeat(cuts[1:], np.diff(cuts))
    step = 1
    while len(narrow := narrow[narrow + step < last[narrow]]):
        near = narrow
        for p in range(0, len(PIVOTS), 4):
            near = near[(np.abs(table[near, p: p + 4] - table[near + step, p: p + 4]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(sorted_prints[near] ^ sorted_prints[near + step]) <= max_bits]
        parent = _merge(parent, near, near + step)
        step += 1
    if free:
        bits = [b for b in range(64) if free >> b & 1]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > WIDE_BUCKET:
                for part in np.array_split(np.array(bits), max_bits + 1):
                    mask = sum(1 << int(x) for x in part)
                    inner = link_buckets(sorted_prints[a:b], sorted_prints[a:b] & np.uint64(mask), max_bits, free & ~mask)
                    parent = _merge(parent, np.arange(a, b), a + inner)
    out = np.empty(len(prints), np.int64)
    out[order] = order[_roots(parent)]
    return out


def near_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within ``max_bits`` bits.

    ``nodes`` has distinct fingerprints with a ``node`` id each. Every bucket
    reports one link per member at most, so dense groups stay linear.
    """
    masks = block_masks(max_bits)
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*[F.lit(i) for i in range(len(masks))])).alias("part")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.element_at(F.array(*[F.lit(_signed(m)) for m in masks]), F.col("part") + 1)))

    def run(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        node, prints, part, key = (table[c].to_numpy() for c in ("node", "fingerprint", "part", "key"))
        for i, mask in enumerate(masks):
            own = np.flatnonzero(part == i)
            if len(own) > 1:
                first = link_buckets(prints[own].view(np.uint64), key[own], max_bits, ((1 << 64) - 1) & ~mask)
                linked = np.flatnonzero(first != np.arange(len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(node[own[linked]]), pa.array(node[own[first[linked]]])], ["a", "b"])

    return keyed.repartition("part", "key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest id reachable over links.

    Texts link when their fingerprints differ in ``max_bits`` bits or fewer.
    Null and empty texts have fingerprint zero and link like any other. Rows
    with a null id get the component of their fingerprint if another row has
    it, else null. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprint-nodes")
    components = connected_components(near_links(nodes, max_bits))
    found = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash components of the whole ``documents`` table: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
