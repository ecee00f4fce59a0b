"""Fill-in-the-middle texts against a plain version over characters. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "é", "😀", "plain words only", "naïve café – ১২৩ 😀 end", "has <P> inside", "<S>", "ends <M>", "< S> is not a mark", "<", "P>x<", "漢字" * 4000, "x" * 70000 + "ß"]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(300)]


def expected(i, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    h = [int(digest[k: k + 8], 16) for k in range(0, 32, 8)]
    p, m = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:p], text[p:m], text[m:]
    if h[3] % 100 < 20:
        return len(text), "spm", p, m - p, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", p, m - p, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_transformed_texts_and_their_restoration(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, output string").repartition(3)
    made = fim.fill_in_middle(docs).withColumn("restored", fim.original_text(F.col("output"), F.col("form")))
    found = {r["doc_id"]: tuple(r)[1:] for r in made.collect()}
    assert found == {i: (*expected(i, t), t or "") for i, t in ROWS}
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(5, "some text"), (5, "some text"), (None, "another text"), (None, None)]
    found = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and len({r["output"] for r in found if r["doc_id"] == 5}) == 1
    assert sorted(r["output"] for r in found if r["doc_id"] is None) == sorted(["", expected("", "another text")[4]])


def test_byte_cuts_fall_on_characters(spark):
    docs = spark.createDataFrame([(i, "é漢😀a" * 9) for i in range(60)], "doc_id long, text string")
    made = fim.fill_in_middle(docs, cut_by="bytes", transformed_pct=100).withColumn("restored", fim.original_text(F.col("output"), F.col("form")))
    for row in made.collect():
        assert row["restored"] == "é漢😀a" * 9
        digest = hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()
        first = min(int(digest[:8], 16) % 91, int(digest[8:16], 16) % 91)
        assert row["prefix_chars"] == len(row["restored"].encode()[:first].decode(errors="ignore"))
    with pytest.raises(ValueError):
        fim.fill_in_middle(docs, cut_by="words")


def test_index_converts_both_ways():
    text = "aé漢b😀cd漢"
    index = fim.MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    starts = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == starts
    inside = [len(text.encode()[:b].decode(errors="ignore")) for b in range(starts[-1] + 1)]
    assert index.to_chars(np.arange(starts[-1] + 1)).tolist() == inside
