"""Sketches and near-duplicate components against comparisons of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from faresight.llm import batches, minhash_dedup as mh

RANDOM = random.Random(11)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "Te") for b in ("ta", "so", "vi", "pe", "q", "é")]


def prose(n: int) -> list[str]:
    return RANDOM.choices(WORDS, k=n)


def changed(words: list[str], times: int) -> list[str]:
    words = list(words)
    for _ in range(times):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
    return words


def texts() -> list[str | None]:
    """Families of near copies that run across the limit, some of them chains, and odd rows."""
    made = [None, "", " \t\n", "one", "ONE", "two words", "two  words", "&& !!", "x" * 300, " ".join(prose(9000))]
    for size in (6, 12, 30, 80, 200):
        for _ in range(6):
            base = prose(size)
            made += [" ".join(changed(base, RANDOM.randrange(1 + size // 8))) for _ in range(6)]
            for _ in range(5):
                base = changed(base, 1 + size // 20)
                made.append(" ".join(base).upper())
    return made


def expected(rows, n):
    """(set size, smallest linked id) of each id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[a: a + n]) for a in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


@pytest.mark.parametrize("shingle_words", [1, 2])
def test_components_match_all_pairs(spark, shingle_words):
    rows = [(i * 2 + 1, t) for i, t in enumerate(texts())]
    RANDOM.shuffle(rows)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, node long, bands string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in mh.near_duplicates(docs, shingle_words).collect()}
    assert found == expected(rows, shingle_words)


@pytest.mark.parametrize("block_shingles", [1 << 22, 300])
def test_stragglers_of_a_crowded_band_are_linked(spark, monkeypatch, block_shingles):
    """A chain whose far ends differ from the first text of their band, in one block and in many."""
    monkeypatch.setattr(mh, "BLOCK_SHINGLES", block_shingles)
    base, rows = prose(60), []
    for i in range(40):
        base = changed(base, 2)
        rows.append((i, " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in mh.near_duplicates(docs, 2).collect()} == expected(rows, 2)


def test_repeated_missing_ids_and_empty_tables(spark):
    a, b = " ".join(prose(50)), " ".join(prose(50))
    docs = spark.createDataFrame([(7, a), (7, a), (9, a), (7, b), (None, b), (None, "alone here"), (None, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in mh.near_duplicates(docs).collect()))
    assert found == [(0, 0, True), (0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert mh.near_duplicates(docs.limit(0)).count() == 0


def test_every_bin_fills_and_agreement_follows_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 60, 4000):
        shared = rng.integers(0, 2**63, size * 8, dtype=np.uint64)
        own = rng.integers(0, 2**63, (2, size), dtype=np.uint64)
        hashes = np.concatenate([shared, own[0], shared, own[1]])
        rows = mh.sketches(hashes, np.array([0, size * 9, size * 18, size * 18]), 600)
        assert (rows[:2] != mh.EMPTY).all() and (rows[2] == mh.EMPTY).all()
        assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.1


def test_long_texts_hash_like_short_ones(monkeypatch):
    monkeypatch.setattr(mh, "SLICE_BYTES", 64)
    text = " ".join(["ab", "C" * 63, "d" * 64, "e" * 65, "F" * 500, "g", " " * 130, *prose(40), "h" * 128]).encode()
    raw = np.frombuffer(text, np.uint8)
    hashes, firsts = mh.word_hashes(raw, np.array([0, len(raw)]))
    starts, stops, _ = batches.word_spans(raw, np.array([0, len(raw)]))
    direct = batches.span_hashes(batches.BYTE_CODES[batches.LOWER[raw]], starts, stops)
    assert hashes.tolist() == direct.tolist() and firsts.tolist() == [0, len(starts)]
