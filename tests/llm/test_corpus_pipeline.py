"""The stages of the text corpus on rows with missing and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

LETTERS = random.Random(5)


def prose(n: int) -> str:
    return " ".join("".join(LETTERS.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_stages_keep_one_row_of_each_text(spark, scratch):
    a, b, c, d = (prose(80) for _ in range(4))
    rows = [(None, a), (None, b), (7, c), (7, c), (7, d), (8, c), (9, "12 !"), (10, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([("x", prose(30)), ("y", d)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(known.select("text").toPandas()["text"]) == sorted([a, b, c, c, d, c])
    found = {}
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_contaminated):
        kept = stage(spark, known, scratch)
        assert kept.columns == docs.columns
        found[stage] = sorted((r["text"], r["doc_id"]) for r in kept.collect())
    assert found[corpus_pipeline.drop_exact_copies] == sorted([(a, None), (b, None), (c, 8), (d, 7)])
    assert found[corpus_pipeline.drop_near_copies] == sorted([(a, None), (b, None), (c, 7), (d, 7)])
    assert [t for t, _ in found[corpus_pipeline.drop_contaminated]] == sorted([a, b, c, c, c])


def test_stages_keep_clashing_columns_and_bear_empty_tables(spark, scratch):
    a, b = prose(80), prose(80)
    docs = spark.createDataFrame(
        [(1, a, "en", 10, "x"), (2, a, "en", 11, "y"), (3, b, None, 12, None)], "doc_id long, text string, lang string, row long, File string")
    spark.createDataFrame([("x", prose(30))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {corpus_pipeline.keep_known_languages: [10, 11, 12], corpus_pipeline.drop_exact_copies: [11, 12],
            corpus_pipeline.drop_near_copies: [10, 12], corpus_pipeline.drop_contaminated: [10, 11, 12]}
    for stage, rows in kept.items():
        found = stage(spark, docs, scratch)
        assert found.schema == docs.schema and sorted(r["row"] for r in found.collect()) == rows
        assert stage(spark, docs.limit(0), scratch).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_run_packs_what_all_stages_keep(spark, scratch):
    benchmark, texts = prose(30), [prose(200 + i) for i in range(20)]
    rows = [(i, t, "en") for i, t in enumerate([*texts, texts[0].upper(), texts[1] + " end", benchmark, "12 34", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", benchmark)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r["doc_id"] for r in packed}) == sorted({*range(1, 20), 20})
    for sequence in {r["sequence_id"] for r in packed}:
        places = sorted((r["offset"], r["length"]) for r in packed if r["sequence_id"] == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 4096
