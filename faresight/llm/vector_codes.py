"""Product-quantised vector codes with exact nearest entries from a GNAT.

Vectors become whole numbers and are cut into parts, each with a codebook of
its own. Codebooks are refined by repeated assignment and averaging. Nearest
entries are found in a geometric near-neighbour access tree: split points store
the range of their distances to every child's entries, so that a few distances
of a query rule out whole children. Bounds are rounded outwards and every
distance that decides is a whole number, so results equal a full comparison.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import materialize
from faresight.sources.tables import read_table

SPLITS = 8
LEAF_ENTRIES = 12
# Share of the distances involved by which a bound must be exceeded before it rules out entries.
ROUNDING = 2.0**-40
# Largest size of a component, so that squared distances over 512 of them fit a long.
LARGEST = 2**26


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``, as whole numbers."""
    reach = int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))
    if reach * reach * a.shape[1] < 2**51:  # every sum is a whole number that a double holds
        x, y = a.astype(float), b.astype(float)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((a - entry) ** 2).sum(1) for entry in b], axis=1)


class SplitTree:
    """A GNAT over codebook entries, or over those whose ascending indexes are ``ids``."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray | None = None):
        if ids is None:  # of equal entries only the first can be nearest
            ids = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self.children: list[SplitTree | None] = []
        if len(ids) <= LEAF_ENTRIES:
            self.ids, self.points = ids, entries[ids]
            return
        chosen = [0]
        gap = squared_distances(entries[ids], entries[ids[:1]])[:, 0]
        while len(chosen) < SPLITS:  # each split point is the entry farthest from those before
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(entries[ids], entries[ids[chosen[-1:]]])[:, 0])
        self.ids = ids[np.sort(chosen)]
        self.points = entries[self.ids]
        rest = np.setdiff1d(ids, self.ids)
        distances = squared_distances(entries[rest], self.points)
        nearest = distances.argmin(1)
        roots = np.sqrt(distances)
        self.low, self.high = np.zeros((2, len(self.ids), len(self.ids)))
        for j in range(len(self.ids)):
            own = nearest == j
            if own.any():
                self.low[:, j], self.high[:, j] = roots[own].min(0), roots[own].max(0)
            self.children.append(SplitTree(entries, rest[own]) if own.any() else None)

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, label: np.ndarray) -> None:
        """Lower ``best`` and ``label`` of the given query rows to the nearest entry here; ties go to the lower index."""
        found = squared_distances(queries[rows], self.points)
        own = found.argmin(1)
        near, ids = found[np.arange(len(rows)), own], self.ids[own]
        better = (near < best[rows]) | ((near == best[rows]) & (ids < label[rows]))
        best[rows[better]], label[rows[better]] = near[better], ids[better]
        if not self.children:
            return
        roots = np.sqrt(found)
        slack = ROUNDING * (roots.max(1) + self.high.max())
        for home in (True, False):  # the nearest split point's child first: it lowers the reach for the others
            for j, child in enumerate(self.children):
                picked = np.flatnonzero((own == j) == home)
                if child is None or not len(picked):
                    continue
                apart = np.maximum(self.low[:, j] - roots[picked], roots[picked] - self.high[:, j]).max(1)
                picked = picked[apart <= np.sqrt(best[rows[picked]]) + slack[picked]]
                if len(picked):
                    child.search(queries, rows[picked], best, label)


def nearest_entries(vectors: np.ndarray, tree: SplitTree) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry to each vector, the lower of equals, and its squared distance."""
    best, label = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
    tree.search(vectors, np.arange(len(vectors)), best, label)
    return label, best


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` as whole numbers, floor(scale * x); null and empty vectors and
    those with null or non-finite components are left out."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if np.abs(found).max(initial=0) > LARGEST:
        raise ValueError(f"a scaled component exceeds {LARGEST}; use a smaller scale")
    return found


def _cuts(width: int, parts: int) -> list[tuple[int, int]]:
    edges = [width * p // parts for p in range(parts + 1)]
    return list(zip(edges, edges[1:]))


def fit_codebooks(whole: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """One codebook for each part, refined over all vectors of :func:`whole_vectors`.

    They start from the vectors with the smallest ids, equal ids in the order of
    their components. In every round an entry becomes the floor of the mean of
    the parts nearest to it; unused entries stay. Only sums and counts of
    entries leave the cluster. Fewer vectors than ``entries`` give shorter
    codebooks, and no vectors none.
    """
    first = whole.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    start = np.array([r[0] for r in first], np.int64)
    cuts = _cuts(start.shape[1], parts)
    books = [start[:, a:b] for a, b in cuts]
    for _ in range(rounds):
        trees = [SplitTree(book) for book in books]

        def tally(batches):
            totals = [np.zeros((len(book), b - a + 1), np.int64) for book, (a, b) in zip(books, cuts)]
            for batch in batches:
                vectors = _matrix(batch["vector"], cuts[-1][1])
                for total, tree, (a, b) in zip(totals, trees, cuts):
                    label, _ = nearest_entries(vectors[:, a:b], tree)
                    np.add.at(total, label, np.c_[vectors[:, a:b], np.ones(len(vectors), np.int64)])
            flat = np.concatenate([t.ravel() for t in totals])
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["cell", "total"])

        summed = np.zeros(sum(len(book) * (b - a + 1) for book, (a, b) in zip(books, cuts)), np.int64)
        for cell, total in whole.select("vector").mapInArrow(tally, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            summed[cell] = total
        at = 0
        for p, (a, b) in enumerate(cuts):
            table = summed[at: at + len(books[p]) * (b - a + 1)].reshape(len(books[p]), -1)
            at += table.size
            count = table[:, -1:]
            books[p] = np.where(count > 0, table[:, :-1] // np.maximum(count, 1), books[p])
    return books


def encode(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """vec_id, label, ``code`` (two hex digits for each part's entry) and ``error``, the squared distance to the coded vector."""
    cuts = _cuts(sum(book.shape[1] for book in books), len(books)) if books else []
    trees = [SplitTree(book) for book in books]

    def run(batches):
        for batch in batches:
            vectors = _matrix(batch["vector"], cuts[-1][1])
            found = [nearest_entries(vectors[:, a:b], tree) for tree, (a, b) in zip(trees, cuts)]
            codes = np.stack([label for label, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([bytes(c).hex() for c in codes], pa.string()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"])

    return whole.mapInArrow(run, f"vec_id long, label {whole.schema['label'].dataType.simpleString()}, code string, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """The codes of all usable vectors (see :func:`encode`) and the codebooks to read them with.

    Null and empty vectors, those with null or non-finite components, and those of
    another length than the one with the smallest id have no code. Repeated
    rows are coded each; rows without an id too, but they start no codebook.
    An empty table gives an empty result and no codebooks. Other columns are
    ignored. A component above 65,536 in size at the usual scale is refused.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a code has one byte for each part: entries must be 1 to 256, got {entries}")
    whole = materialize(whole_vectors(vectors, id_col, vector_col, label_col, scale), "whole-vectors")
    width = whole.where("vec_id is not null").orderBy("vec_id", "vector").select(F.size("vector")).first()
    whole = whole.where(F.size("vector") == (width[0] if width else 0))
    books = fit_codebooks(whole, parts, entries, rounds)
    return materialize(encode(whole, books), "vector-codes"), books


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of the whole ``embeddings`` table, with each label's total error and the codebooks' digest."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
