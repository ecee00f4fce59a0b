"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the hashed 2- to 4-byte n-grams of labelled texts per
language. The resulting matrix of log probabilities, languages by buckets, is
broadcast; a batch of texts is scored by sparse look-ups summed per text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import LOWER, held_out, text_bytes, text_slices
from faresight.sources.tables import read_table

BUCKET_BITS = 16
ORDERS = (2, 3, 4)
SMOOTHING = 0.5
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_buckets(raw: np.ndarray, ends: np.ndarray) -> Iterable[np.ndarray]:
    """For each order, the bucket of the n-gram starting at every byte.

    N-grams that would leave their text get the extra last bucket.
    """
    raw = LOWER[raw].astype(np.uint32)
    for n in ORDERS:
        code = np.full(len(raw), n, np.uint32)
        for i in range(min(n, len(raw))):
            code[: len(raw) - i] = code[: len(raw) - i] * np.uint32(16777619) ^ raw[i:]
        bucket = ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
        for back in range(1, n):
            at = ends[1:] - back
            bucket[at[at >= ends[:-1]]] = 1 << BUCKET_BITS
        yield bucket


def training_counts(labelled: DataFrame, languages: list[str], tasks: int) -> np.ndarray:
    """N-gram counts by language and bucket, from rows of (lang, text)."""
    size = (1 << BUCKET_BITS) + 1

    def run(batches):
        counts = np.zeros(len(languages) * size, np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in text_slices(batches):
            raw, ends = text_bytes(batch["text"])
            language = np.repeat([number[x] for x in batch["lang"].to_pylist()], np.diff(ends)) * size
            for bucket in ngram_buckets(raw, ends):
                counts += np.bincount(language + bucket, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    total = np.zeros(len(languages) * size, np.int64)
    for row in labelled.select("lang", "text").repartition(tasks).mapInArrow(run, "counts binary").toLocalIterator():
        total += np.frombuffer(row[0], np.int64)
    return total.reshape(len(languages), size)[:, :-1]


class LanguageModel:
    """Languages, their log priors and the log probability of every bucket, with a zero last bucket."""

    def __init__(self, languages: list[str], documents: list[int], counts: np.ndarray):
        self.languages = languages
        if languages:
            self.priors = np.log(np.array(documents) / sum(documents))
            smooth = counts + SMOOTHING
            self.table = np.hstack([np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.zeros((len(languages), 1))])

    def posteriors(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of every language for every text."""
        full = np.flatnonzero(np.diff(ends))
        scores = np.tile(self.priors, (len(ends) - 1, 1))
        if len(full):
            for bucket in ngram_buckets(raw, ends):
                for i, row in enumerate(self.table):
                    scores[full, i] += np.add.reduceat(row[bucket], ends[full])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, sample_per_language: int = 4000) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang); null languages and texts are left out.

    At most about ``sample_per_language`` texts of each language are used,
    chosen by a hash of the id, so training costs the same for any corpus.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in usable.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel([], [], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    return LanguageModel(list(sizes), list(sizes.values()), training_counts(sample, list(sizes), tasks=12))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability) of rows with ``doc_id`` and ``text``.

    Texts that are null or hold no letter get the language ``und`` with score
    0, as do all texts when the model knows no language. Extra columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in text_slices(batches):
            known = np.array([bool(model.languages) and t is not None and LETTER.search(t) is not None
                              for t in batch["text"].to_pylist()], bool)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if known.any():
                chances = model.posteriors(*text_bytes(batch["text"]))
                best = chances.argmax(axis=1)
                names[known] = np.array(model.languages, object)[best[known]]
                scores[known] = chances[np.arange(len(best)), best][known]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents, by id, never takes part in training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(4, 2)))
    return identify(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
