"""The language model: whole probabilities, scores that don't depend on storage, and use of context."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from faresight.llm.lm_scoring import ADDED, GROUP_SHIFT, GROUPS, LEAVES, WIDTH, context_model, context_rows, score_texts

# Made-up sentences in which a word's successor is fixed, while all words are equally frequent.
ORDERED = ["red fox runs home", "old owl sees mice", "big cat eats fish"]


def docs(spark, texts):
    rows = [(i, t, i % 10 == 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")


def test_scores_do_not_depend_on_partitions_or_order(spark):
    words = np.random.default_rng(5).zipf(1.3, 20_000) % 3000
    texts = [" ".join(f"w{w}" for w in words[i * 50: i * 50 + 50]) for i in range(400)] + ["", None, "w1"]
    given = docs(spark, texts)

    def scores(df):
        return {r["doc_id"]: r["score"] for r in score_texts(df).collect()}

    one = scores(given.coalesce(1))
    assert len(one) == len(texts) and scores(given.repartition(8)) == pytest.approx(one, rel=1e-9)


def test_probabilities_of_all_leaves_add_up_to_one():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 2**63, 9000, dtype=np.uint64) << np.uint64(1))
    counts = rng.integers(1, 50, len(codes))
    masses = np.bincount((codes >> GROUP_SHIFT).astype(np.int64), counts + ADDED, GROUPS) + ADDED
    model = context_model(pd.DataFrame({"code": codes.view(np.int64), "n": counts}), masses)
    assert len(model.words) == GROUPS * (WIDTH - 1) and len(np.unique(model.leaves_of(codes))) == LEAVES
    rows = context_rows(codes[:200], np.array([0, 200]))
    model.update(rows, model.leaves_of(codes[:200]), np.zeros(len(model.weights), np.int64))
    for at in (0, 7, 199):
        every = model.log_probabilities(np.repeat(rows[:, at: at + 1], LEAVES, axis=1), np.arange(LEAVES))
        assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_expected_words_score_higher_than_the_same_words_shuffled(spark):
    texts = ORDERED * 400
    texts[0], texts[10] = "red fox runs home", "fox home red runs"
    got = {r["doc_id"]: r for r in score_texts(docs(spark, texts)).where("doc_id in (0, 10)").collect()}
    assert got[0]["base_score"] == pytest.approx(got[10]["base_score"])
    assert got[0]["score"] > got[10]["score"] and got[0]["score"] > got[0]["base_score"]
