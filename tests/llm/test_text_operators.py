"""Text-corpus operators against brute force on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from faresight.llm import (
    decontamination, exact_dedup, html_extraction, language_id, lm_scoring, packing, passages, simhash_dedup,
    substring_dedup, suffix_dedup, toxicity,
)

random.seed(7)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "pe", "q")]


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS) for _ in range(n))


BASE = [prose(40 + i) for i in range(25)]
TEXTS = [
    *BASE, None, "", " \n\t ", "É", "one", BASE[0], BASE[0].upper(), BASE[1] + " tail", prose(5) + " " + BASE[2][30:200] + " " + prose(6),
    BASE[3] + "\n" + BASE[3], "&&& !!! ...", prose(3000), "x" * 400,
]
ROWS = [(i * 3 + 1, t, "en" if i % 2 else None, "digest") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, repeats, empty and long texts, and a column whose name an operator also uses."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, digest string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, digest string")


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_cuckoo_index_matches_a_dict():
    index, expected = exact_dedup.CuckooIndex(buckets=2), {}
    for i in range(3000):
        key = hashlib.sha256(str(random.randrange(900)).encode()).digest()
        if random.random() < 0.3:
            assert index.delete(key) == (expected.pop(key, None) is not None)
        else:
            index.insert(key, i)
            expected[key] = i
        assert index.get(key) == expected.get(key)
    assert dict(index.items()) == expected and index.size == len(expected)


def test_exact_duplicates(docs, no_docs):
    groups = {}
    for i, t, *_ in ROWS:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids}
    assert by_id(exact_dedup.exact_duplicates(docs)) == expected
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_withdrawn_copies_leave_the_live_index(spark):
    rows = [(b"a" * 32, 5, 2), (b"a" * 32, 5, -2), (b"b" * 32, 7, 1)]
    live = exact_dedup.live_groups(spark.createDataFrame(rows, "digest binary, keep_id long, group_size long"))
    assert [bytes(r["digest"]) for r in live.collect()] == [b"b" * 32]


def test_simhash_components(docs, no_docs):
    prints = {}
    for i, t, *_ in ROWS:
        words = (t or "").encode().lower().split()
        shingles = [b" ".join(words[a: a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert by_id(simhash_dedup.near_duplicates(docs)) == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_crowded_buckets_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "WIDE_BUCKET", 8)
    base = np.random.default_rng(3).integers(0, 1 << 62, 30, dtype=np.uint64)
    prints = np.unique(np.r_[base, base ^ np.uint64(5), base ^ np.uint64(1 << 40)])
    first = simhash_dedup.link_buckets(prints, np.zeros(len(prints), np.int64), 3)
    linked = {(int(a), int(b)) for a in range(len(prints)) for b in range(len(prints)) if int(prints[a] ^ prints[b]).bit_count() <= 3}
    assert all(first[a] == first[b] for a, b in linked) and len(set(first.tolist())) == 30


def test_suffix_array_orders_all_suffixes():
    for size, letters in ((1, 1), (9, 1), (200, 2), (300, 256)):
        text = bytes(random.randrange(letters) for _ in range(size))
        order = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8), size + 8)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])


@pytest.fixture(params=["indexed", "split"])
def frequent_grams(request, monkeypatch):
    """Repeats are found alike whether a gram's segments are indexed or split into windows."""
    if request.param == "split":
        monkeypatch.setattr(passages, "FREQUENT_UNITS", 0)


def test_repeated_strings(docs, no_docs, frequent_grams):
    seen, expected = set(), {}
    for i, t, *_ in ROWS:
        body = (t or "").encode()
        gone = np.zeros(len(body), bool)
        for a in range(len(body) - 99):
            if body[a: a + 100] in seen:
                gone[a: a + 100] = True
            seen.add(body[a: a + 100])
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        expected[i] = (len(body), int(gone.sum()), runs, bytes(np.frombuffer(body, np.uint8)[~gone]))
    found = {k: (*v[:3], bytes(v[3])) for k, v in by_id(suffix_dedup.remove_repeated_strings(docs)).items()}
    assert found == expected
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_repeated_word_sequences(docs, no_docs, frequent_grams):
    seen, expected = set(), {}
    for i, t, *_ in ROWS:
        words = (t or "").encode().split()
        windows = [tuple(words[a: a + 13]) for a in range(len(words) - 12)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(13)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), b" ".join(w for a, w in enumerate(words) if a not in gone))
    found = {k: (*v[:2], bytes(v[2])) for k, v in by_id(substring_dedup.remove_repeated_sequences(docs)).items()}
    assert found == expected
    assert substring_dedup.remove_repeated_sequences(no_docs).count() == 0


def test_contamination_in_one_or_several_blocks(spark, docs):
    passage = " ".join(BASE[4].split()[3:18])
    items = spark.createDataFrame([("a", passage), ("b", "one"), ("c", None), ("d", ""), ("a", passage.upper())], "item_id string, text string")
    for size in (1, 1 << 20):
        found = {r["doc_id"]: r for r in decontamination.contamination(docs, items, block_bytes=size).collect()}
        assert len(found) == len(ROWS)
        assert (found[13]["n_hit"], found[13]["items"], found[13]["contaminated"]) == (15, ["a"], True)
        one = found[3 * TEXTS.index("one") + 1]
        assert (one["n_words"], one["n_hit"], one["items"]) == (1, 1, ["b"])
        assert sum(r["n_hit"] > 0 for r in found.values()) == 2
    assert not any(r["contaminated"] for r in decontamination.contamination(docs, items.limit(0)).collect())


def test_languages(spark, no_docs):
    rows = [(i, f"der die und {prose(5)} ung" if i % 2 else f"the and of {prose(5)} ing", "de" if i % 2 else "en") for i in range(60)]
    train = spark.createDataFrame([*rows, (90, None, "en"), (91, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.train(train)
    asked = spark.createDataFrame([(1, "die und der ung"), (2, "and the of ing"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    assert {k: v[0] for k, v in by_id(language_id.identify(asked, model)).items()} == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und"}
    untrained = language_id.train(no_docs)
    assert {v for v in by_id(language_id.identify(asked, untrained)).values()} == {("und", 0.0)}


def test_packing_round_trip(docs, no_docs):
    packed = packing.pack_texts(docs, sequence_tokens=256).collect()
    used = {}
    for r in packed:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in ROWS}
    found = {}
    for r in packed:
        found[r["doc_id"]] = found.get(r["doc_id"], 0) + r["length"]
    assert found == sizes
    assert len(used) <= -(-sum(sizes.values()) // 256) + 1
    assert packing.pack_texts(no_docs).count() == 0


def test_pieces_have_the_ids_of_direct_encoding(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    letters = ["GELDİ", "İİ", "ışık", "Éa", "ΣΑΣ", "ǅ", "ß", "naïve", "Kelvin", "ﬁn", "१२", "x1", "Å", "DŽ", "e\u0301"]
    texts = [" ".join(random.choice(letters) + random.choice(["", "", "!", ".,", "(", "'s", "-"]) + random.choice(["", random.choice(letters)])
                      for _ in range(n)) for n in (1, 2, 5, 40, 400) for _ in range(8)]
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"])
             for r in packing.pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sequence_tokens=64).collect()}
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at: at + 64]
            expected[i, piece] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert found == expected


def test_language_model_counts_and_gain(docs, no_docs):
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (F.col("doc_id") % 5 == 0).alias("held_out"))
    counts = {}
    for i, t, *_ in ROWS:
        if i % 5:
            for w in [*(t or "").encode().lower().split(), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in lm_scoring.score_texts(marked).collect():
        tokens = [*(TEXTS[r["doc_id"] // 3] or "").encode().lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(base) and np.isfinite(r["score"])
    assert lm_scoring.score_texts(marked.limit(0)).count() == 0


def test_toxic_labels_follow_from_one_telling_word_and_repeated_voters_count_once():
    labels = np.repeat([1, 0], [40, 400])
    votes = np.zeros((440, 4), np.float32)
    votes[:10, 0] = votes[10:20, 1] = 1  # two words, each alone in ten toxic texts
    votes[20:40, 2:] = votes[40:60, 2:] = 1  # two voters that always agree and are wrong half the time
    chance = toxicity.posterior_labels(votes, labels)
    assert chance[:20].min() > 0.9 and chance[60:].max() < 0.1
    alone = toxicity.posterior_labels(votes[:, :3], labels)
    assert np.allclose(chance, alone, atol=0.02)


def test_toxicity_learns_words(spark, docs):
    rows = [(prose(12) + (" grobnik " + prose(3) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([(1, "such a grobnik"), (2, prose(10)), (3, None), (4, "")], "doc_id long, text string")
    assert {k: v[1] for k, v in by_id(toxicity.score(asked, model)).items()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert toxicity.score(docs, toxicity.train(spark.createDataFrame([], "text string, toxic int"))).count() == len(ROWS)


PAGE = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav>Menu</nav><div class="cookie-notice">OK?</div>
<article><h1>Big  &amp; small</h1><p>First<b>bold</b> line<br>next<p>Second&nbsp;one</p><div class="comments">nice!</div></article>
<footer>end</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (4, "http://a.example/2", "<p>bare <i>text"), (5, "http://b.example", "<div><<>")]
    found = by_id(html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[1][1] == "Big & small Firstbold line next Second one"
    assert found[2][1:] == ("", 0) and found[3][1:] == ("", 0) and found[4][1] == "bare text" and 5 in found


def test_repeated_site_furniture_is_removed():
    pages = [f"<body><div class='top'>Welcome {i % 3}</div><div class='body'>{prose(9)} {i}</div></body>" for i in range(5)]
    style = html_extraction.parse(pages[0])[1][0][0]
    assert html_extraction.main_text(pages[0], frozenset({style})).startswith(pages[0].split("'body'>")[1][:10])


def extracted(spark, pages):
    """Texts of (url, html) pages, in their order."""
    rows = [(i, *page) for i, page in enumerate(pages)]
    found = by_id(html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    return [found[i][1] for i in range(len(rows))]


def test_copies_of_a_page_do_not_empty_its_host(spark):
    texts = [f"{prose(12)} {i}" for i in range(60)]
    for wrap in ("<html><body><div class='text'>{}</div></body></html>", "<body><div class='text'><article>{}</article></div></body>"):
        copies = [(f"http://c.example/copy/{i}", wrap.format("<p>the same page</p>")) for i in range(600)]
        versions = [("http://c.example/again", wrap.format(f"<p>one page</p><p>read {i} times</p>")) for i in range(20)]
        pages = [(f"http://c.example/{i}", wrap.format(f"<p>{t}</p>")) for i, t in enumerate(texts)]
        found = extracted(spark, copies + versions + pages)
        assert found[620:] == texts and found[0] == "the same page" and found[600] == "one page read 0 times"


def test_an_article_stays_in_a_dropped_branch():
    page = "<body><div class='wrap'>Hello<article>Story</article></div></body>"
    wrap = html_extraction.parse(page.replace("article", "p"))[1][-1][0]
    assert html_extraction.main_text(page, frozenset({wrap})) == "Story"


def test_rows_delivered_twice_keep_their_text(spark, frequent_grams):
    text, other = prose(60), prose(70)
    rows = [(1, text), (1, text), (2, other), (2, prose(3) + " " + text), (3, other + " " + other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in suffix_dedup.remove_repeated_strings(docs).collect())
    sizes = [len(t) for _, t in rows]
    assert kept == sorted(zip((1, 1, 2, 2, 3), sizes, (0, 0, 0, sizes[0], sizes[4] - 1)))
    words = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeated_sequences(docs).collect())
    assert words == [(1, 60, 0), (1, 60, 0), (2, 63, 60), (2, 70, 0), (3, 140, 140)]


def test_names_alone_do_not_remove_articles_or_headings():
    page = """<body class="no-sidebar"><div class="entry share-enabled"><article class="post comments-open"><h2 id="how-to-share-files">Share files</h2>
    <section id="navigation">Steer</section><div class="comments-area">nice!</div></article></div></body>"""
    assert html_extraction.main_text(page) == "Share files Steer"
    assert html_extraction.main_text(page.replace("article", "div")) == "Share files"


def test_repeated_boxes_are_removed_outside_articles_and_where_they_link(spark):
    texts = [f"{prose(12)} {i}" for i in range(8)]
    box, links = "<div class='qx'><p>Read our other stories</p></div>", "<div class='qy'>See <a href='/a'>our best stories</a> <a href='/b'>and the latest</a></div>"
    named = "<div class='newsletter-box'>Get all news by mail</div>"
    inside = [(f"http://d.example/{i}", f"<article><h2>Part</h2><p>{t}</p>{links}{named}{box}<table><tr><td>Yes</td><td>{i}</td></tr></table></article>")
              for i, t in enumerate(texts)]
    deep = [(f"http://e.example/{i}", "<div>" * 20 + f"<p>{t}</p>{box}" + "</div>" * 20) for i, t in enumerate(texts)]
    assert extracted(spark, inside + deep) == [f"Part {t} Read our other stories Yes {i}" for i, t in enumerate(texts)] + texts


def test_articles_come_back_whole(spark):
    """Generated pages of one site, whose articles repeat sentences and small boxes of each other."""
    stock = ["Keep away from children.", "Serves four.", "See you next week!"]
    pages, texts = [], []
    for i in range(40):
        parts = [("h1", f"Recipe {i % 7}"), ("div class='level'", f"Level: {random.choice(['easy', 'hard'])}"), ("p", random.choice(stock)), ("p", prose(20)),
                 ("blockquote", "Good food takes time."), ("pre", "220 C"), ("section class='tips'", random.choice(stock)), ("p", prose(9)), ("p", stock[0])]
        body = "".join(f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in parts)
        menu = "<nav><a href='/'>Home</a></nav><div class='teaser'><a href='/x'>Try this too</a></div>"
        pages.append((f"http://f.example/{i}", f"<html><body>{menu}<article>{body}</article>{menu}<footer>Imprint</footer></body></html>"))
        texts.append(" ".join(text for _, text in parts))
    assert extracted(spark, pages) == texts
