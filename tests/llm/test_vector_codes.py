"""Vector codes against a plain full comparison. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from faresight.llm import vector_codes as vc


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry, in whole numbers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    split = [(i, [v[p * width: (p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in split[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for _, v in split:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry for k, entry in enumerate(books[p])]
    codes = {}
    for i, v in split:
        found = [nearest(v[p], books[p]) for p in range(parts)]
        codes[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    return codes, books


@pytest.mark.parametrize("spread", [0.004, 60.0])
def test_codes_match_a_full_comparison(spark, spread):
    """A narrow spread gives many ties, a wide one large numbers."""
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(0, spread, (420, 12))).tolist()
    vectors[40] = vectors[7]
    vectors[300:330] = [vectors[9]] * 30
    odd = [(5000, None), (5001, [1.0] * 11 + [None]), (5002, [float("nan")] * 12), (5003, [float("inf")] + [0.0] * 11), (5004, []), (5005, [0.0] * 12)]
    rows = [(3 * i, v) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(i, v, None if i % 5 else i % 3, "x") for i, v in rows], "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = vc.compress_vectors(table)
    expected, expected_books = plain_codes([r for r in rows if r[1] != []])
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert [b.tolist() for b in books] == expected_books


def test_few_missing_and_oversized_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    few = spark.createDataFrame([(4, [0.5, 1.0, 1.5, 2.0], None), (4, [0.5, 1.0, 1.5, 2.0], None), (None, [0.5, 1.0, 1.5, 2.5], "a"), (9, [1.0], "a")], schema)
    codes, books = vc.compress_vectors(few)
    assert sorted((r["vec_id"] or 0, r["code"]) for r in codes.collect()) == [(0, "00000000"), (4, "00000001"), (4, "00000001")]
    assert len(books[0]) == 2
    codes, books = vc.compress_vectors(few.limit(0))
    assert codes.count() == 0 and books == []
    with pytest.raises(Exception, match="smaller scale"):
        vc.compress_vectors(spark.createDataFrame([(1, [1e9] * 4, None)], schema))


def test_tree_rules_out_entries_but_never_the_nearest():
    rng = np.random.default_rng(8)
    centers = rng.integers(-10**5, 10**5, (9, 6))
    entries = np.repeat(centers, 25, axis=0) + rng.integers(-40, 40, (225, 6))
    queries = np.r_[entries, entries[::-1] + rng.integers(-60, 60, (225, 6)), (entries[1:] + entries[:-1]) // 2]
    distances = vc.squared_distances(queries, entries)
    assert (distances == ((queries[:, None] - entries[None]) ** 2).sum(2)).all()
    seen = []
    search = vc.SplitTree.search

    def counted(self, all_queries, rows, best, label):
        seen.append(len(rows) * len(self.ids))
        search(self, all_queries, rows, best, label)

    vc.SplitTree.search = counted
    try:
        label, best = vc.nearest_entries(queries, vc.SplitTree(entries))
    finally:
        vc.SplitTree.search = search
    assert label.tolist() == distances.argmin(1).tolist() and best.tolist() == distances.min(1).tolist()
    assert sum(seen) < 0.4 * distances.size
