"""Near-duplicate detection by word shingles with fast similarity sketches.

A text's distinct shingles are hashed into the bins of a sketch in rounds.
Early rounds place each shingle in one bin drawn by its hash, so that a long
text fills all bins within a few rounds; late rounds place every shingle in one
given bin, so that the shortest text fills them too. A bin keeps the smallest
hash of the first round that reached it. Two texts agree in each bin with a
probability equal to their similarity, and as closely to the mean as with
independent hash functions.

Bins are joined into bands. Texts that share a band are compared on their full
shingle sets, first with one text of the band only. Texts that this leaves
outside the group of that one are then compared with all others of the band.
Near copies thereby cost a few comparisons each, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import (
    BYTE_CODES, LOWER, MULTIPLIER, SLICE_BYTES, SPACED, id_and_text, materialize, mix, span_hashes, text_bytes, text_slices,
    word_spans,
)
from faresight.llm.components import connected_components
from faresight.sources.tables import read_table

# Two texts of similarity 0.8 share none of 30 bands of 5 bins in 7 of a million cases.
BANDS, BAND_BINS = 30, 5
EMPTY = np.uint64(2**64 - 1)
STEP = np.uint64(MULTIPLIER)
HASHES_AT_ONCE = 1 << 18
BLOCK_SHINGLES = 1 << 22
POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(SLICE_BYTES - 1, STEP)])


def _long_word(raw: np.ndarray) -> np.ndarray:
    """The hash that :func:`span_hashes` gives a word, summed slice by slice."""
    total = len(raw)
    for at in range(0, len(raw), SLICE_BYTES):
        codes = BYTE_CODES[LOWER[raw[at: at + SLICE_BYTES]]]
        total += int((codes * POWERS[: len(codes)]).sum()) * pow(MULTIPLIER, at, 1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z lower-cased, and where each text's words start in that list.

    A single text longer than a slice is hashed in pieces that end at white space.
    """
    if len(raw) <= SLICE_BYTES:
        starts, stops, firsts = word_spans(raw, ends)
        return span_hashes(BYTE_CODES[LOWER[raw]], starts, stops), firsts
    found, at = [], 0
    while at < len(raw):
        stop = min(at + SLICE_BYTES, len(raw))
        spaces = np.flatnonzero(~SPACED[raw[at:stop]])
        if len(spaces) or stop == len(raw):
            stop = at + int(spaces[-1]) + 1 if stop < len(raw) else stop
            found.append(word_hashes(raw[at:stop], np.array([0, stop - at]))[0])
        else:  # one word fills the piece
            while stop < len(raw) and SPACED[raw[stop: stop + SLICE_BYTES]].all():
                stop += SLICE_BYTES
            stop = min(len(raw), stop + int((~SPACED[raw[stop: stop + SLICE_BYTES]]).argmax())) if stop < len(raw) else len(raw)
            found.append(_long_word(raw[at:stop]))
        at = stop
    hashes = np.concatenate(found)
    return hashes, np.array([0, len(hashes)])


def shingle_sets(raw: np.ndarray, ends: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, in order, and where each text's set starts in that list.

    A text with fewer words, but not none, has its whole word sequence as one shingle.
    """
    hashes, firsts = word_hashes(raw, ends)
    counts = np.diff(firsts)
    found, owners = [], []
    runs = hashes
    for size in range(1, shingle_words + 1):
        if size > 1:
            runs = mix(runs[:-1] * STEP + hashes[size - 1:])
        if size < shingle_words:
            short = np.flatnonzero(counts == size)
            found.append(runs[firsts[short]])
            owners.append(short)
    owner = np.repeat(np.arange(len(counts)), counts)[: len(runs)]
    whole = np.arange(len(runs)) + shingle_words <= firsts[owner + 1]
    found, owners = np.concatenate([*found, runs[whole]]), np.concatenate([*owners, owner[whole]])
    order = np.argsort(found) if len(counts) == 1 else np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def sketches(hashes: np.ndarray, firsts: np.ndarray, bins: int) -> np.ndarray:
    """The sketch of every set, one row each; an empty set's bins stay empty."""
    sizes = np.diff(firsts)
    result = np.full((len(sizes), bins), EMPTY)
    open_sets = np.flatnonzero(sizes)
    state = result[open_sets]
    owner = np.repeat(np.arange(len(open_sets)), sizes[open_sets])
    for turn in range(2 * bins):
        if not len(open_sets):
            break
        free, seed = (state == EMPTY).ravel(), np.uint64((turn + 1) * MULTIPLIER % (1 << 64))
        cells = state.ravel()
        for at in range(0, len(hashes), HASHES_AT_ONCE):
            value = mix(hashes[at: at + HASHES_AT_ONCE] + seed)
            place = (value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
            cell = owner[at: at + HASHES_AT_ONCE] * bins + place.astype(np.int64)
            fresh = free[cell]
            np.minimum.at(cells, cell[fresh], value[fresh])
        state = cells.reshape(-1, bins)
        full = (state != EMPTY).all(axis=1)
        if full.any():
            result[open_sets[full]] = state[full]
            left = ~full[owner]
            hashes, owner = hashes[left], (np.cumsum(~full) - 1)[owner[left]]
            open_sets, state = open_sets[~full], state[~full]
    return result


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of consecutive bins; equal keys mean equal bins of the same band."""
    grouped = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), grouped.shape[:2])
    for column in range(grouped.shape[2]):
        keys = mix(keys * STEP + grouped[:, :, column])
    return keys.view(np.int64)


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.view(np.int64)))


def text_sketches(docs: DataFrame, shingle_words: int, bands: int, band_bins: int) -> DataFrame:
    """doc_id, n_shingles, a ``digest`` of the shingle set and its ``bands`` (none for a text without words)."""

    def run(batches):
        for part in text_slices(batches):
            hashes, firsts = shingle_sets(*text_bytes(part["text"]), shingle_words)
            sizes = np.diff(firsts)
            digests = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(firsts[:-1], firsts[1:])]
            keys = band_keys(sketches(hashes, firsts, bands * band_bins)[sizes > 0], bands)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys.ravel(), np.r_[0, np.cumsum((sizes > 0) * bands)])],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingles_of(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and its full set of ``shingles`` for every row of (node, digest); ``docs`` has their texts."""

    def run(batches):
        for part in text_slices(batches):
            hashes, firsts = shingle_sets(*text_bytes(part["text"]), shingle_words)
            own = np.array([xxhash.xxh3_128_digest(hashes[a:b].tobytes()) == d.as_py() for a, b, d in zip(firsts[:-1], firsts[1:], part["digest"])], bool)
            # Another row may have the same id but another text.
            yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(hashes, firsts)], ["node", "shingles"]).filter(pa.array(own))

    return docs.join(nodes.select(F.col("node").alias("doc_id"), "digest"), "doc_id").select("doc_id", "text", "digest").mapInArrow(
        run, "node long, shingles array<long>")


def _similar(a: Column, b: Column, min_pct: int) -> Column:
    """Whether two sets have an intersection of at least ``min_pct`` percent of their union."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (100 * small >= min_pct * large) & (100 * shared >= min_pct * (small + large - shared))


def confirmed(pairs: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Those of the node pairs (a, b) whose full shingle sets are similar enough."""
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(_similar(F.col("of_a"), F.col("of_b"), min_pct)).select("a", "b")
    )


def block_links(nodes: pa.Table, min_pct: int) -> pa.Table:
    """Links from every stray to similar others of the block, one to each of their groups at most.

    Shared shingles are counted for a stray and all others at once, through
    one sorted list of the others' shingles.
    """
    sets = nodes["shingles"].combine_chunks()
    sizes, hashes = sets.value_lengths().to_numpy(zero_copy_only=False), sets.flatten().to_numpy()
    firsts = np.r_[0, np.cumsum(sizes)]
    node, component, stray, other = (nodes[c].to_numpy() for c in ("node", "component", "stray", "other"))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    listed = np.flatnonzero(other[owner])
    listed = listed[np.argsort(hashes[listed])]
    ordered, owner = hashes[listed], owner[listed]
    links = []
    for x in np.flatnonzero(stray):
        own = hashes[firsts[x]: firsts[x + 1]]
        low, high = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
        counts = high - low
        found = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[found], minlength=len(sizes))
        similar = np.flatnonzero((100 * shared >= min_pct * (sizes[x] + sizes - shared)) & other & (component != component[x]))
        links += [(node[x], node[similar[i]]) for i in np.unique(component[similar], return_index=True)[1]]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _links_apart(shared: DataFrame, groups: DataFrame, sets: DataFrame, min_pct: int) -> DataFrame:
    """Links between groups over bands whose nodes are not all in one group, as those of near copies mostly are.

    All nodes of a band were compared with its center. Those left outside the
    center's group, the strays, are compared here with all others of the band,
    in blocks of limited size, so that pairs never become rows.
    """
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component_id", "node"))
    main = placed.where("node = center").select("key", F.col("component").alias("main")).distinct()
    rest = placed.where("node <> center").join(sets.select("node", F.size("shingles").alias("size")), "node").join(main, "key").select(
        "key", "node", "component", "size", (F.col("component") != F.col("main")).alias("is_stray"))
    blocks = rest.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.sum(F.when(F.col("is_stray"), F.col("size"))) / BLOCK_SHINGLES).alias("stray_blocks"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("other_blocks")).where("least <> most and stray_blocks > 0")
    dealt = rest.join(blocks.drop("least", "most"), "key")
    dealt = dealt.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)))
    dealt = dealt.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    dealt = dealt.select(
        "key", "i", "j", "node", "component", (F.col("is_stray") & (F.col("i") == F.pmod(F.hash("node"), "stray_blocks"))).alias("stray"),
        (F.col("j") == F.pmod(F.hash("node"), "other_blocks")).alias("other")).where("stray or other")
    return dealt.join(sets, "node").groupBy("key", "i", "j").applyInArrow(lambda nodes: block_links(nodes, min_pct), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_pct: int = 80, bands: int = BANDS, band_bins: int = BAND_BINS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable over links) and kept (whether that is the row's own).

    Texts link when their distinct shingles, in lower case, have an intersection
    of at least ``min_pct`` percent of their union. Null texts and those without
    words have no shingles and link with nothing. Equal sets are one node, so
    copies cost nothing further. Texts that share their id share a node if it is
    the smallest of their copies. A row without an id takes the component of a
    row with an equal set, else null. An empty table gives an empty result;
    other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    rows = materialize(text_sketches(texts, shingle_words, bands, band_bins), "sketches")
    nodes = materialize(
        rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).where("node is not null"), "sketch-nodes")
    members = nodes.select("node", "digest", F.explode("bands").alias("key"))
    centers = members.groupBy("key").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center <> last").select("key", "center")
    shared = materialize(members.join(centers, "key"), "shared-bands")
    sets = materialize(shingles_of(texts, shared.select("node", "digest").distinct(), shingle_words), "shingle-sets")
    pairs = shared.where("node <> center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct()
    groups = connected_components(confirmed(pairs, sets, min_pct))
    groups = connected_components(groups.toDF("a", "b").union(_links_apart(shared, groups, sets, min_pct)))
    found = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component_id", "node").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(found, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the whole ``documents`` table over 2-word shingles with a similarity of at least 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
